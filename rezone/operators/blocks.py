"""Skew-aware cogroup that bounds the size of the block a task receives from either table.

One counting pass finds the skewed keys. A side that is too large for a key is salted into buckets,
and the other side's rows for that key are replicated to each bucket. All other keys are left unsplit.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from rezone.runtime import materialize

# Skewed keys are broadcast up to this count (a few megabytes); above it, a regular join is used.
MAX_BROADCAST_KEYS = 200_000


@dataclass(frozen=True)
class CogroupSide:
    """One input of a cogroup.

    ``limit`` is the approximate maximum total ``weight`` per block. Rows with the same ``split_by``
    value get the same salt, which also keeps the split deterministic across task retries.
    """

    rows: DataFrame
    split_by: str
    limit: int
    weight: str = "1"


@dataclass(frozen=True)
class CogroupBlocks:
    """Two tables grouped into blocks by ``keys``. Each left/right row pair with the same key shares exactly one block.

    If ``right_is_split``, some left rows are replicated across blocks and flagged ``is_partial``.
    """

    left: DataFrame
    right: DataFrame
    keys: tuple[str, ...]
    right_is_split: bool = False

    def where(self, condition: str) -> CogroupBlocks:
        """Filter both sides by a SQL condition."""
        return replace(
            self, left=self.left.where(condition), right=self.right.where(condition)
        )

    def apply(
        self,
        func: Callable[..., pa.Table],
        schema: str,
        left: list[str],
        right: list[str],
    ) -> DataFrame:
        """Call ``func`` on each block's two Arrow tables, shuffling only the named columns."""
        left_grouped = self.left.selectExpr(*self.keys, *dict.fromkeys(left)).groupBy(
            *self.keys
        )
        right_grouped = self.right.selectExpr(
            *self.keys, *dict.fromkeys(right)
        ).groupBy(*self.keys)
        return left_grouped.cogroup(right_grouped).applyInArrow(func, schema)


def _find_skewed_keys(left: CogroupSide, right: CogroupSide, key: str) -> DataFrame:
    weights = left.rows.selectExpr(
        key, f"{left.weight} AS left_load", "0 AS right_load"
    ).union(right.rows.selectExpr(key, "0", right.weight))
    return (
        weights.groupBy(key)
        .agg(
            expr(
                f"int(greatest(ceil(sum(left_load) / {left.limit}), 1)) AS left_parts"
            ),
            expr(
                f"int(greatest(ceil(sum(right_load) / {right.limit}), 1)) AS right_parts"
            ),
        )
        .where("left_parts > 1 OR right_parts > 1")
    )


def _add_salt(
    side: CogroupSide, skewed_keys: DataFrame, key: str, side_name: str, other: str
) -> DataFrame:
    return side.rows.join(skewed_keys, key, "left").selectExpr(
        "*",
        "coalesce(right_parts > 1, false) AS is_partial",
        f"int(pmod(xxhash64({side.split_by}), coalesce({side_name}_parts, 1))) AS {side_name}_part",
        f"explode(sequence(0, coalesce({other}_parts, 1) - 1)) AS {other}_part",
    )


def divide_into_blocks(
    left: CogroupSide, right: CogroupSide, key: str
) -> CogroupBlocks:
    """Sum each side's weight per ``key`` and salt the keys for which either side exceeds its limit."""
    skewed_keys = _find_skewed_keys(left, right, key)
    collected_keys = skewed_keys.limit(MAX_BROADCAST_KEYS + 1).toArrow()
    if not collected_keys.num_rows:
        return CogroupBlocks(left.rows, right.rows, (key,))

    if collected_keys.num_rows <= MAX_BROADCAST_KEYS:
        skewed_keys = broadcast(
            skewed_keys.sparkSession.createDataFrame(collected_keys)
        )
        right_is_split = pc.max(collected_keys["right_parts"]).as_py() > 1
    else:
        skewed_keys = materialize(skewed_keys)
        right_is_split = not skewed_keys.where("right_parts > 1").isEmpty()
    return CogroupBlocks(
        _add_salt(left, skewed_keys, key, "left", "right"),
        _add_salt(right, skewed_keys, key, "right", "left"),
        (key, "left_part", "right_part"),
        right_is_split,
    )
