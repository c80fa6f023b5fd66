"""Count keys, such as words, across a corpus and sum per-key values for each text.

A key table grows with the corpus, so it stays distributed. A bounded number of its most frequent keys are
broadcast for map-side lookup. The remaining keys are joined, so the join has no hot keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, zeroifnull

from rezone.llm.arrays import columns_to_numpy, reduce_lists, run_offsets
from rezone.llm.scratch import ScratchDir
from rezone.llm.words import text_spans

# Maps an array of texts to their keys (unsigned integers below 2**63) and the offsets of each text's keys.
KeyExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

_COUNTING_SPAN_BYTES = 2**21


@dataclass(frozen=True)
class KeyTable:
    """A lookup table whose ``rows`` hold each corpus ``key``, its count ``uses`` and the double columns ``values``."""

    keys_of: KeyExtractor
    rows: DataFrame
    values: Sequence[str]


def count_keys(docs: DataFrame, extract_keys: KeyExtractor) -> DataFrame:
    """Count each ``key`` in all texts (``uses``) and in texts that are not ``held_out`` (``trained``)."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (held_out,) = columns_to_numpy(batch, "held_out")
            tagged_keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
            for span in text_spans(batch["text"], _COUNTING_SPAN_BYTES):
                keys, offsets = extract_keys(batch["text"][span])
                span_keys, span_counts = np.unique_counts(
                    keys << 1 | np.repeat(held_out[span], np.diff(offsets))
                )
                tagged_keys, counts = np.concatenate(
                    [tagged_keys, span_keys]
                ), np.concatenate([counts, span_counts])
                order = np.argsort(tagged_keys, kind="stable")
                runs = run_offsets(tagged_keys[order])
                tagged_keys, counts = tagged_keys[order[runs[:-1]]], reduce_lists(
                    np.add, counts[order], runs
                )
            keys = (tagged_keys >> 1).view(np.int64)
            runs = run_offsets(keys)
            total_counts, train_counts = (
                reduce_lists(np.add, weights, runs)
                for weights in (counts, counts * (tagged_keys & 1 == 0))
            )
            yield pa.record_batch(
                {"key": keys[runs[:-1]], "uses": total_counts, "trained": train_counts}
            )

    partial_counts = docs.select("text", "held_out").mapInArrow(
        count_partition, "key bigint, uses bigint, trained bigint"
    )
    return partial_counts.groupBy("key").agg(
        F.sum("uses").alias("uses"), F.sum("trained").alias("trained")
    )


class _KeyIndex:
    """A single-probe hash index with a binary search fallback. On a collision, the more frequent key gets the slot."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self._keys, self._values = keys, values
        self._shift = 63 - len(keys).bit_length()
        self._order = np.argsort(keys)
        self._sorted = keys[self._order]
        self._entries = np.zeros(2 ** (64 - self._shift), np.int32)
        self._entries[self._slots(keys[::-1])] = np.arange(len(keys))[::-1]

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15) >> self._shift).view(np.int64)

    def add_up(
        self, keys: np.ndarray, offsets: np.ndarray
    ) -> list[np.ndarray | pa.Array]:
        """Return, per key list, the sum of each value column over indexed keys, followed by the unmatched keys."""
        entries = self._entries.take(self._slots(keys)).astype(np.int64)
        misses = np.flatnonzero(self._keys.take(entries) != keys)
        entries[misses] = self._order[np.searchsorted(self._sorted, keys[misses])]
        unmatched = misses[self._keys[entries[misses]] != keys[misses]]
        entries[unmatched] = -1
        sums = [
            reduce_lists(np.add, column.take(entries), offsets)
            for column in self._values
        ]
        unmatched_offsets = np.searchsorted(unmatched, offsets).astype(np.int32)
        return [
            *sums,
            pa.ListArray.from_arrays(unmatched_offsets, keys[unmatched].view(np.int64)),
        ]


def _collect_frequent_keys(
    table: KeyTable, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the keys that each account for more than ``1 / limit`` of all occurrences, with their values.

    Returns fewer than ``limit`` keys by descending frequency, plus a zero-valued sentinel for all other keys.
    """
    (total,) = table.rows.selectExpr("coalesce(sum(uses), 0)").first()
    frequent = (
        table.rows.where(col("uses") > total // max(limit, 1))
        .toArrow()
        .sort_by([("uses", "descending")])
    )
    values = np.array(
        [np.append(frequent[name].to_numpy(), 0.0) for name in table.values]
    )
    return np.append(frequent["key"].to_numpy(), -1).view(np.uint64), values


def sum_over_texts(
    docs: DataFrame,
    tables: Sequence[KeyTable],
    max_broadcast_keys: int,
    scratch: ScratchDir,
) -> DataFrame:
    """Replace each row's ``text`` with the sums of the tables' values over the keys in that text."""
    passthrough_schema = docs.drop("text").schema
    extractors = [table.keys_of for table in tables]
    fields = [
        f"{field.name} {field.dataType.simpleString()}" for field in passthrough_schema
    ]
    for table_idx, table in enumerate(tables):
        fields += [
            *(f"{name} double" for name in table.values),
            f"rest_{table_idx} array<bigint>",
        ]
    frequent_keys_bc = docs.sparkSession.sparkContext.broadcast(
        [_collect_frequent_keys(table, max_broadcast_keys) for table in tables]
    )

    def sum_over_frequent_keys(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        indexes = [_KeyIndex(*lookup) for lookup in frequent_keys_bc.value]
        for batch in batches:
            for span in text_spans(batch["text"]):
                columns = batch[span].select(passthrough_schema.names).columns
                for index, extract_keys in zip(indexes, extractors):
                    columns += index.add_up(*extract_keys(batch["text"][span]))
                yield pa.record_batch(columns, [field.split()[0] for field in fields])

    result = partial_sums = scratch.store_numbered(
        docs.mapInArrow(sum_over_frequent_keys, ", ".join(fields)), "row_no"
    )
    frequent_keys_bc.unpersist()
    for table_idx, table in enumerate(tables):
        rare_key_values = partial_sums.select(
            "row_no", explode(f"rest_{table_idx}").alias("key")
        ).join(table.rows, "key")
        rare_key_sums = rare_key_values.groupBy("row_no").agg(
            *(F.sum(name).alias(f"more_{name}") for name in table.values)
        )
        totals = {name: col(name) + zeroifnull(f"more_{name}") for name in table.values}
        result = result.join(rare_key_sums, "row_no", "left").withColumns(totals)
    return result.select(
        *passthrough_schema.names, *(name for table in tables for name in table.values)
    )
