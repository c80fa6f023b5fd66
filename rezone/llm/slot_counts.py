"""Count hashed features across a corpus in a fixed number of slots (hash buckets)."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rezone.llm.arrays import pack_lists, unpack_lists

_PAGES = 1024
_PAGE_SCHEMA = "page bigint, slots binary, counts binary"


def count_slots(
    df: DataFrame,
    extract_slots: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    n_slots: int,
) -> np.ndarray:
    """Count how often ``extract_slots`` yields each slot index in ``[0, n_slots)``, across all rows.

    Each task computes partial counts. These are merged on the executors by page (a contiguous range of slots),
    so the driver collects at most ``n_slots`` totals regardless of the number of tasks.
    """

    def to_pages(counters: np.ndarray) -> Iterator[pa.RecordBatch]:
        used_slots = np.flatnonzero(counters)
        offsets = np.searchsorted(used_slots, np.arange(_PAGES + 1) * n_slots // _PAGES)
        pages = {
            "page": np.arange(_PAGES),
            "slots": pack_lists(used_slots, offsets),
            "counts": pack_lists(counters[used_slots], offsets),
        }
        yield pa.record_batch(pages).filter(np.diff(offsets) > 0)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(n_slots, np.int64)
        for batch in batches:
            for slots in extract_slots(batch):
                np.add.at(counters, slots, 1)
        return to_pages(counters)

    def merge_counts(pages: Iterable[pa.RecordBatch]) -> np.ndarray:
        counters = np.zeros(n_slots, np.int64)
        for batch in pages:
            np.add.at(
                counters,
                unpack_lists(batch["slots"], np.int64)[0],
                unpack_lists(batch["counts"], np.int64)[0],
            )
        return counters

    partial_counts = df.mapInArrow(count_partition, _PAGE_SCHEMA).repartition("page")
    return merge_counts(
        partial_counts.mapInArrow(
            lambda pages: to_pages(merge_counts(pages)), _PAGE_SCHEMA
        )
        .toArrow()
        .to_batches()
    )
