"""Find settlements: connected components of densely populated grid cells, using 8-connectivity.

The grid is partitioned into square patches that overlap their neighbours by one cell, so any two
adjacent cells share at least one patch. Each patch is labelled independently, and only the shared
cells enter the distributed connected-components step that merges settlements across patches.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_distinct

from rezone.operators.components import connected_components, label_components
from rezone.runtime import materialize

CELLS_PER_PATCH_SIDE = 256

_LABELLED_PATCH_SCHEMA = "fragment bigint, shared_cell bigint, target_id bigint, cells bigint, population bigint"


def _label_patch(
    cell_target_totals: pa.Table, patch_size: int, min_population: int
) -> pa.Table:
    """Label the connected components of dense cells within one patch.

    A cell is identified by its lowest point id, and a component (``fragment``) by its lowest cell id.
    """
    cell_target_totals = cell_target_totals.sort_by("first_point")
    x, y, population = (
        cell_target_totals[name].to_numpy() for name in ("x", "y", "population")
    )
    stride = patch_size + 2
    cell_idx = x * stride + y
    dense_rows = np.flatnonzero(
        np.bincount(cell_idx, population)[cell_idx] >= min_population
    )

    cell_to_first_row = np.full(stride * stride + 1, len(cell_idx))
    np.minimum.at(cell_to_first_row, cell_idx[dense_rows], dense_rows)
    first_rows = cell_to_first_row[cell_idx[dense_rows]]
    # Checking only the N, SE, E and NE neighbours covers every pair of adjacent cells.
    neighbours = cell_to_first_row[
        cell_idx[dense_rows, None] + [1, stride - 1, stride, stride + 1]
    ]
    dense_idx, direction_idx = np.nonzero(neighbours < len(cell_idx))
    component_labels = label_components(
        len(cell_idx), first_rows[dense_idx], neighbours[dense_idx, direction_idx]
    )[first_rows]

    point_ids = cell_target_totals["first_point"].to_numpy()
    x = x[dense_rows]
    y = y[dense_rows]
    is_owned_by_patch = (x < patch_size) & (y < patch_size)
    return pa.table(
        {
            "fragment": point_ids[component_labels],
            "shared_cell": pa.array(
                point_ids[first_rows], mask=(x % patch_size > 0) & (y % patch_size > 0)
            ),
            "target_id": cell_target_totals["target_id"].take(dense_rows),
            "cells": (is_owned_by_patch & (first_rows == dense_rows)).astype(np.int64),
            "population": is_owned_by_patch * population[dense_rows],
        }
    )


def find_settlements(
    points: DataFrame, min_population: int, patch_size: int = CELLS_PER_PATCH_SIDE
) -> DataFrame:
    """Return one row per settlement, keyed by its lowest point id, with ``cells``, ``population`` and ``targets``.

    ``points`` must have ``point_id``, ``population``, ``target_id``, ``cell_x`` and ``cell_y``. A cell
    is dense if its population is at least ``min_population``.
    """
    cell_target_totals = points.groupBy("cell_x", "cell_y", "target_id").agg(
        F.sum("population").alias("population"), F.min("point_id").alias("first_point")
    )
    fragments = materialize(
        cell_target_totals.selectExpr(
            "*",
            f"explode(sequence(floor((cell_x - 1) / {patch_size}), floor(cell_x / {patch_size}))) AS patch_x",
        )
        .selectExpr(
            "*",
            f"explode(sequence(floor((cell_y - 1) / {patch_size}), floor(cell_y / {patch_size}))) AS patch_y",
        )
        .selectExpr(
            "* EXCEPT (cell_x, cell_y)",
            f"cell_x - {patch_size} * patch_x AS x",
            f"cell_y - {patch_size} * patch_y AS y",
        )
        .groupBy("patch_x", "patch_y")
        .applyInArrow(
            lambda patch: _label_patch(patch, patch_size, min_population),
            _LABELLED_PATCH_SCHEMA,
        )
        .groupBy("fragment", "shared_cell", "target_id")
        .agg(F.sum("cells").alias("cells"), F.sum("population").alias("population"))
    )
    links = fragments.where("shared_cell != fragment").selectExpr(
        "fragment AS node", "shared_cell AS other"
    )
    return (
        fragments.join(
            connected_components(links).withColumnRenamed("node", "fragment"),
            "fragment",
            "left",
        )
        .groupBy(coalesce("component", "fragment").alias("settlement"))
        .agg(
            F.min("fragment").alias("settlement_id"),
            F.sum("cells").alias("cells"),
            F.sum("population").alias("population"),
            count_distinct("target_id").alias("targets"),
        )
        .drop("settlement")
    )
