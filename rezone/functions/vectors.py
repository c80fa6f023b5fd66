"""Arithmetic on low-dimensional vectors stored as ``array<double>``."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def dot_sql(a: str, b: str) -> str:
    """Return SQL for the dot product of two vectors."""
    return f"aggregate(zip_with({a}, {b}, (u, v) -> u * v), 0D, (total, term) -> total + term)"


def squared_distance_sql(a: str, b: str) -> str:
    """Return SQL for the squared Euclidean distance between two vectors."""
    return f"aggregate(zip_with({a}, {b}, (u, v) -> u - v), 0D, (total, gap) -> total + gap * gap)"


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length vectors to a matrix with one row per vector."""
    return np.asarray(pc.list_flatten(vectors)).reshape(len(vectors), -1)


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances between the rows of ``a`` and ``b`` with one matrix product."""
    centre = b.mean(axis=0)
    a, b = a - centre, b - centre
    return np.maximum((a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T, 0)
