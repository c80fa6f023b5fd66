"""Task-local cosine similarity within small groups of vectors, and between queries and a block of vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from rezone.llm.arrays import columns_to_numpy, lengths_to_offsets, run_offsets

_MAX_CELLS_PER_BATCH = 2**21


def _unit_vectors(embeddings: pa.ListArray, rows: np.ndarray) -> np.ndarray:
    """Return the selected rows as L2-normalised float64 vectors. All must have the same dimension."""
    values = (
        embeddings.take(rows.ravel())
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(*rows.shape, -1)
    )
    values /= np.abs(values).max(axis=-1, keepdims=True)
    return values / np.linalg.norm(values, axis=-1, keepdims=True)


def _group_indices_by_value(values: np.ndarray) -> dict[int, np.ndarray]:
    unique_values, counts = np.unique(values, return_counts=True)
    return dict(
        zip(
            unique_values.tolist(),
            np.split(np.argsort(values), lengths_to_offsets(counts)[1:-1]),
        )
    )


def hyperplane_codes(
    embeddings: pa.ListArray, num_tables: int, seed: list[int]
) -> pa.ListArray:
    """Compute a 64-bit random-hyperplane LSH code for each vector and hash table."""
    codes = np.zeros((len(embeddings), num_tables), np.int64)
    for dimensions, rows in _group_indices_by_value(
        embeddings.value_lengths().to_numpy()
    ).items():
        vectors = _unit_vectors(embeddings, rows)
        for table in range(num_tables):
            planes = np.random.default_rng([*seed, table]).standard_normal(
                (dimensions, 64)
            )
            codes[rows, table] = np.packbits(vectors @ planes > 0, axis=1).view(
                np.int64
            )[:, 0]
    return pa.ListArray.from_arrays(
        np.arange(len(codes) + 1, dtype=np.int32) * num_tables, codes.ravel()
    )


def _tile_cosines(
    batch: pa.RecordBatch, tile_keys: list[str]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and pairwise cosine similarities for batches of tiles with the same shape.

    Self-pairs and pairs with the same non-zero ``side`` are masked with ``-inf``.
    """
    nodes, sides, *keys = columns_to_numpy(batch, "node", "side", *tile_keys)
    offsets = run_offsets(*keys)
    shapes = (
        np.diff(offsets) << 32
        | batch["embedding"].value_lengths().to_numpy()[offsets[:-1]]
    )
    for shape, tiles in _group_indices_by_value(shapes).items():
        size, dimensions = divmod(shape, 2**32)
        tiles_per_batch = max(1, _MAX_CELLS_PER_BATCH // (size * max(size, dimensions)))
        for start in range(0, len(tiles), tiles_per_batch):
            rows = offsets[tiles[start : start + tiles_per_batch], None] + np.arange(
                size
            )
            vectors = _unit_vectors(batch["embedding"], rows)
            cosines = vectors @ vectors.swapaxes(1, 2)
            left, right = rows[:, :, None], rows[:, None, :]
            cosines[
                (nodes[left] == nodes[right])
                | ((sides[left] == sides[right]) & (sides[left] != 0))
            ] = -np.inf
            yield rows, cosines


def local_join(
    batch: pa.RecordBatch, tile_keys: list[str], best: int, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield up to ``best`` nearest neighbours (``other``) per ``node`` and tile, with cosine at least its ``floor``.

    Also include the lowest-id neighbour that meets ``threshold``, so each cluster connects through a few hub nodes.
    """
    nodes, min_cosines = columns_to_numpy(batch, "node", "floor")
    for rows, cosines in _tile_cosines(batch, tile_keys):
        is_candidate = cosines >= min_cosines[rows][:, :, None]
        is_match = cosines >= threshold
        if best < rows.shape[1]:
            np.put_along_axis(
                is_candidate,
                np.argpartition(cosines, -best, axis=2)[:, :, :-best],
                False,
                axis=2,
            )
        min_id_index = np.where(
            is_match, nodes[rows][:, None, :], np.iinfo(np.int64).max
        ).argmin(axis=2, keepdims=True)
        tile, member, neighbour = indices = np.nonzero(
            is_candidate | (is_match & (np.arange(rows.shape[1]) == min_id_index))
        )
        pairs = {
            "node": nodes[rows[tile, member]],
            "other": nodes[rows[tile, neighbour]],
        }
        yield pa.record_batch({**pairs, "cosine": cosines[indices]})


def count_tile_links(
    batch: pa.RecordBatch, tile_keys: list[str], threshold: float, keep: list[str]
) -> Iterator[pa.RecordBatch]:
    """Count each row's neighbours within its tile, omitting rows that have none.

    Yields the ``keep`` columns, the neighbour count (``nodes``) and the sum of their ``copies`` (``links``).
    """
    (copies,) = columns_to_numpy(batch, "copies")
    for rows, cosines in _tile_cosines(batch, tile_keys):
        is_match = cosines >= threshold
        degrees = is_match.sum(axis=2)
        link_counts = np.einsum("tmo,to->tm", is_match, copies[rows])
        linked = batch.select(keep).take(rows[degrees > 0])
        yield linked.append_column("nodes", degrees[degrees > 0]).append_column(
            "links", link_counts[degrees > 0]
        )


def count_links(
    queries: pa.RecordBatch, block: pa.RecordBatch, threshold: float
) -> np.ndarray:
    """Count, by brute force, the other vectors in ``block`` that share each query's ``scope`` and meet ``threshold``."""
    query_nodes, query_scopes = columns_to_numpy(queries, "node", "scope")
    nodes, scopes = columns_to_numpy(block, "node", "scope")
    counts = np.zeros(len(queries), np.int64)
    rows_by_scope = _group_indices_by_value(scopes)
    for scope, query_rows in _group_indices_by_value(query_scopes).items():
        if (rows := rows_by_scope.get(scope)) is None:
            continue
        query_vectors = _unit_vectors(queries["embedding"], query_rows)
        for chunk in np.array_split(
            rows,
            min(len(rows), len(rows) * len(query_rows) // _MAX_CELLS_PER_BATCH + 1),
        ):
            is_match = (
                query_vectors @ _unit_vectors(block["embedding"], chunk).T >= threshold
            )
            counts[query_rows] += (
                is_match & (query_nodes[query_rows, None] != nodes[chunk])
            ).sum(axis=1)
    return counts
