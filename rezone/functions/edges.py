"""The polygons of one block of work as flat arrays of edges, for use inside a task."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Pairs are formed about this many at a time, which bounds memory and stays within the CPU's cache.
PAIRS_PER_STEP = 30_000


class Edges(NamedTuple):
    """Edges from (``x1``, ``y1``) to (``x2``, ``y2``), with the running numbers of polygon and ring."""

    polygon: np.ndarray
    ring: np.ndarray
    x1: np.ndarray
    y1: np.ndarray
    x2: np.ndarray
    y2: np.ndarray

    def take(self, which: np.ndarray | slice) -> Edges:
        """The edges picked by an index, mask or slice."""
        return self._make(column[which] for column in self)

    def of_polygons(self, first: int, last: int) -> Edges:
        """The edges of a range of polygons, both ends included."""
        return self.take(slice(*np.searchsorted(self.polygon, [first, last + 1])))

    def reversed_where(self, turn: np.ndarray) -> Edges:
        """The same edges, with the marked ones running the other way."""
        return self._replace(
            x1=np.where(turn, self.x2, self.x1),
            y1=np.where(turn, self.y2, self.y1),
            x2=np.where(turn, self.x1, self.x2),
            y2=np.where(turn, self.y1, self.y2),
        )

    def bounds(self) -> list[np.ndarray]:
        """The west, south, east and north end of each polygon."""
        firsts = np.flatnonzero(np.diff(self.polygon, prepend=-1))
        ends = (self.x1, self.x2), (self.y1, self.y2)
        return [
            extreme.reduceat(extreme(*pair), firsts)
            for extreme in (np.minimum, np.maximum)
            for pair in ends
        ]


def coordinates(spots: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The x and y of an Arrow array of positions."""
    return pc.list_element(spots, 0).to_numpy(), pc.list_element(spots, 1).to_numpy()


def polygon_edges(polygons: pa.ChunkedArray) -> Edges:
    """The edges of a column of polygons in stored order. Rings alternate x and y, and every polygon has an edge."""
    polygons = polygons.combine_chunks()
    rings = polygons.flatten()
    x, y = rings.flatten().to_numpy().reshape(-1, 2).T
    ring_of = rings.value_parent_indices().to_numpy()[::2]
    starts = np.flatnonzero(ring_of[:-1] == ring_of[1:])
    ring = ring_of[starts]
    polygon = polygons.value_parent_indices().to_numpy()[ring]
    return Edges(polygon, ring, x[starts], y[starts], x[starts + 1], y[starts + 1])


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each range's number with each integer in it, in steps that hold whole ranges."""
    counts = stops - starts
    cuts = np.flatnonzero(np.diff(np.cumsum(counts) // PAIRS_PER_STEP)) + 1
    for numbers in np.split(np.arange(len(counts)), cuts):
        sizes = counts[numbers]
        shifts = starts[numbers] - np.cumsum(sizes) + sizes
        yield np.repeat(numbers, sizes), np.arange(sizes.sum()) + np.repeat(
            shifts, sizes
        )


def squared_edge_distances(
    to_x: np.ndarray, to_y: np.ndarray, dx: np.ndarray, dy: np.ndarray
) -> np.ndarray:
    """The squared distance of points from edges, both given as vectors from the edge's start."""
    along = np.clip(
        (to_x * dx + to_y * dy) / np.maximum(dx * dx + dy * dy, np.finfo(float).tiny),
        0,
        1,
    )
    return (to_x - along * dx) ** 2 + (to_y - along * dy) ** 2
