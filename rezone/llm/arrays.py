"""NumPy and Arrow helpers for use inside Spark tasks.

Ragged arrays (many short lists) are represented as a flat ``values`` array plus ``offsets``: list ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert the lengths of consecutive lists to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def list_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each value's parent list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows with equal values in all ``keys``."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def reduce_lists(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each list with ``ufunc``. Empty lists reduce to 0."""
    non_empty = np.flatnonzero(np.diff(offsets))
    result = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    result[non_empty] = ufunc.reduceat(values, offsets[non_empty])
    return result


def sort_and_dedup_lists(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each list, returning the new values and offsets. Sorts ``values`` in place."""
    bounds = offsets.tolist()
    for start, end in zip(bounds, bounds[1:]):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    first_indices = np.flatnonzero(is_first[:-1])
    return values[first_indices], np.searchsorted(first_indices, offsets)


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive row slices with total weight at most ``limit``. A row over the limit gets its own slice."""
    prefix_sums = lengths_to_offsets(weights)
    start = 0
    while start < len(weights):
        end = max(
            int(np.searchsorted(prefix_sums, prefix_sums[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, end)
        start = end


def pack_lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each list into one binary value, which is much cheaper for Spark to transfer than an array."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_lists(
    column: pa.Array, dtype: np.typing.DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string column into values and offsets. Nulls are treated as empty lists."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, column.offset * 8
    )
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def fingerprint_sets(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Compute a 16-byte fingerprint for each set of 64-bit hashes."""
    hash_sums = np.stack(
        [reduce_lists(np.add, hashes, offsets) for hashes in (values, mix64(values))],
        axis=1,
    )
    return pack_lists(hash_sums.ravel(), 2 * np.arange(len(offsets)))


def columns_to_numpy(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Convert the named columns of a batch to NumPy arrays."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches so that every output batch except the last is at least ``min_bytes``."""
    buffered, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffered.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= min_bytes:
            yield pa.concat_batches(buffered)
            buffered, buffered_bytes = [], 0
    if buffered:
        yield pa.concat_batches(buffered)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no group spans two batches. The input must be sorted by non-null ``keys``."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = int(run_offsets(*columns_to_numpy(batch, *keys))[-2])
        if last_group_start or (
            buffered and any(buffered[-1][key][-1] != batch[key][0] for key in keys)
        ):
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)
