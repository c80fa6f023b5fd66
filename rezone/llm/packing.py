"""Pack pieces into sequences using best-fit bin packing in bulk-synchronous steps.

Each step range-sorts the pending pieces together with the gaps (free space) of open sequences by descending size.
A sequential scan would push each gap onto a stack and pop one for each piece: its successor, the smallest
free gap that fits it. Pieces competing for the same gap are assigned in rank order.

The stack is never materialized. Its height is a prefix sum, computed for each partition from the counts of the
preceding partitions, and a piece's gap is the previous row at the same height. Pieces that reach an empty
stack open new sequences, but only up to a lower bound on the number required. The gaps are then updated
for the next step. Packing takes about ten steps regardless of the number of pieces.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    inline,
    isnull,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from rezone.runtime import materialize

# Row kinds. A gap sorts before a piece of the same size so that exact fits are matched.
_GAP, _WAITING, _PLACED = 0, 1, 2


def _range_sort(df: DataFrame) -> DataFrame:
    """Sort by descending size. ``place`` increases in sort order and is consecutive within a partition."""
    order = (col("kind") == _PLACED, desc("size"), "kind", "id")
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(
        sorted_df.withColumns(
            {"range": spark_partition_id(), "place": monotonically_increasing_id()}
        )
    )


def _collect_size_runs(sorted_df: DataFrame) -> list[Row]:
    """Collect row counts by partition, size and kind: at most two counts per size, plus one per partition."""
    active_groups = sorted_df.where(col("kind") != _PLACED).groupBy(
        "range", "size", "kind"
    )
    return sorted(
        active_groups.agg(
            F.min("place").alias("first"), count("*").alias("rows")
        ).collect(),
        key=lambda r: r.first,
    )


def _min_new_sequences(runs: Sequence[Row], capacity: int) -> int:
    """Return a lower bound on the number of additional sequences required.

    Pieces longer than half the capacity need one sequence each. If there are none, the bound comes from the
    largest token excess of pieces over gaps at or above any given size, which must go into new sequences.
    """
    num_large = sum(
        run.rows for run in runs if run.kind == _WAITING and 2 * run.size > capacity
    )
    excess_tokens = itertools.accumulate(
        run.size * run.rows * (1 if run.kind == _WAITING else -1) for run in runs
    )
    return num_large or max(0, math.ceil(max(excess_tokens) / capacity))


def _stack_deltas(runs: Sequence[Row], max_piece_size: int) -> list[int]:
    """Return the change in stack height per row for each run.

    A gap is pushed once per piece it is guaranteed to fit, capped so that slots do not greatly outnumber pieces.
    """
    num_pieces = sum(run.rows for run in runs if run.kind == _WAITING)
    gap_slots = [
        (run.size // max_piece_size, run.rows) for run in runs if run.kind == _GAP
    ]
    max_slots = 1
    while (
        any(slots > max_slots for slots, _ in gap_slots)
        and sum(min(slots, max_slots) * num_gaps for slots, num_gaps in gap_slots)
        < num_pieces
    ):
        max_slots *= 2
    return [
        max(1, min(run.size // max_piece_size, max_slots)) if run.kind == _GAP else -1
        for run in runs
    ]


def _match_pieces_to_gaps(
    sorted_df: DataFrame, runs: Sequence[Row], new_ids: range, capacity: int
) -> DataFrame:
    """Assign each gap and each matched piece a ``sequence_id`` and that sequence's free capacity, ``room``."""
    max_piece_size = max(run.size for run in runs if run.kind == _WAITING)
    deltas = _stack_deltas(runs, max_piece_size)
    heights = itertools.accumulate(
        (delta * run.rows for delta, run in zip(deltas, runs)), initial=0
    )
    run_stats = [
        run.asDict() | {"move": delta, "below": height}
        for run, delta, height in zip(runs, deltas, heights)
    ]
    run_stats = broadcast(
        sorted_df.sparkSession.createDataFrame(pa.Table.from_pylist(run_stats))
    )
    is_gap = col("kind") == _GAP
    slots = when(is_gap, sequence(lit(1), "move")).otherwise(array(lit(0)))
    with_heights = (
        sorted_df.join(run_stats, ["range", "size", "kind"])
        .withColumn("seat", explode(slots))
        .withColumn("height", expr("below + (place - first) * move + seat"))
    )

    # Gaps and pieces alternate at each height, so a window partition has at most two rows per size.
    # Unmatched pieces have heights 0, -1, -2 and so on, longest first.
    gap = struct(col("id").alias("sequence_id"), col("size").alias("room"))
    best_fit_gap = lag(gap).over(Window.partitionBy("height").orderBy("place"))
    new_id = new_ids.start + expr(f"-height DIV {capacity // max_piece_size}")
    new_sequence = when(
        new_id < new_ids.stop,
        struct(new_id.alias("sequence_id"), lit(capacity).alias("room")),
    )
    matched = with_heights.withColumn(
        "found", coalesce(when(is_gap, gap), best_fit_gap, new_sequence)
    )
    return matched.where("seat <= 1").select("kind", "size", "id", "place", "found.*")


def _place_matched_pieces(matched: DataFrame, capacity: int) -> DataFrame:
    """Assign offsets to matched pieces and emit each sequence's remaining gap. Unmatched pieces stay pending."""
    sequence_window = Window.partitionBy(
        coalesce("sequence_id", -1 - col("id"))
    ).orderBy("place")
    cumulative_size = F.sum(
        when(col("kind") == _WAITING, col("size")).otherwise(0)
    ).over(sequence_window)
    with_free_space = matched.withColumns(
        {
            "left": col("room") - cumulative_size,
            "next": lead("place").over(sequence_window),
        }
    )
    piece = struct(
        when(isnull("sequence_id"), _WAITING).otherwise(_PLACED).alias("kind"),
        "size",
        "id",
        "sequence_id",
        (capacity - col("left") - col("size")).alias("offset"),
    )
    gap = (
        piece.withField("kind", lit(_GAP))
        .withField("size", col("left"))
        .withField("id", col("sequence_id"))
    )
    output_rows = array(
        when(col("kind") == _WAITING, piece),
        when(isnull("next") & (col("left") > 0), gap),
    )
    return with_free_space.select(inline(output_rows)).where("kind IS NOT NULL")


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add a zero-based ``sequence_id`` and an ``offset`` within it to each row, replacing any such columns.

    The pieces of a sequence are contiguous, and their total ``length`` is at most ``capacity``.
    Duplicate rows are separate pieces, and pieces of equal length are assigned in input order.
    Raises ``ValueError`` if a length is null or outside ``[1, capacity]``.
    """
    row_structs = pieces.drop("sequence_id", "offset").select(struct("*").alias("row"))
    with_ids = materialize(row_structs.withColumn("id", monotonically_increasing_id()))
    null_placement = (
        "CAST(NULL AS bigint) AS sequence_id",
        "CAST(NULL AS bigint) AS offset",
    )
    steps = [
        _range_sort(
            with_ids.selectExpr(
                f"{_WAITING} AS kind",
                "bigint(row.length) AS size",
                "id",
                *null_placement,
            )
        )
    ]
    runs, num_sequences = _collect_size_runs(steps[0]), 0
    if not all(run.size is not None and 1 <= run.size <= capacity for run in runs):
        raise ValueError(f"Every piece must have a length from 1 to {capacity}.")

    while pending_sizes := [run.size for run in runs if run.kind == _WAITING]:
        usable_runs = [run for run in runs if run.size >= pending_sizes[-1]]
        new_ids = range(
            num_sequences, num_sequences + _min_new_sequences(usable_runs, capacity)
        )
        steps.append(
            _range_sort(
                _place_matched_pieces(
                    _match_pieces_to_gaps(steps[-1], usable_runs, new_ids, capacity),
                    capacity,
                )
            )
        )
        runs, num_sequences = _collect_size_runs(steps[-1]), new_ids.stop

    placed = reduce(DataFrame.unionByName, steps).where(col("kind") == _PLACED)
    return with_ids.join(placed, "id").select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the pieces' token ``ids`` per ``sequence_id``, with their ``doc_ids`` and ``offsets`` for masking."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, binary(''), (head, more) -> concat(head, more)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )
