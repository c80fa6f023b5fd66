"""Linear models fitted from cross-product (Gram) matrices.

Least squares needs only the sums of products of its variables. These are aggregated in one distributed
pass, so the size of the system solved on the driver depends on profile length, not the number of zones.
"""

from __future__ import annotations

import math
import warnings
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rezone.functions.vectors import as_matrix
from rezone.runtime import collect_bounded

MAX_MATRIX_ENTRIES = 1_000_000

# Candidate ridge penalties, in squared percentage points per zone.
RIDGE_PENALTIES = (0.01, 0.1, 0.3, 1.0, 3.0, 10.0, 30.0, 100.0, 1000.0)


def _batch_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups, vectors = batch["group"].to_numpy(), as_matrix(batch["vector"])
        keys = np.unique(groups)
        products = [
            (rows.T @ rows).ravel() for rows in (vectors[groups == key] for key in keys)
        ]
        yield pa.record_batch({"group": keys, "products": products})


def cross_products(
    df: DataFrame, vector_sql: str, group: str = "0"
) -> dict[int, np.ndarray]:
    """Sum ``outer(z, z)`` for each value of the integer ``group``, where ``z`` is the vector with 1 prepended.

    The first row of each matrix therefore holds the row count and the sum of each variable.
    """
    entries = (
        df.selectExpr(
            f"bigint({group}) AS group", f"concat(array(1D), {vector_sql}) AS vector"
        )
        .mapInArrow(_batch_products, "group bigint, products array<double>")
        .selectExpr("group", "posexplode(products) AS (place, product)")
        .groupBy("group", "place")
        .agg(F.sum("product").alias("product"))
    )
    values_by_group = defaultdict(list)
    for key, _, product in sorted(
        collect_bounded(entries, MAX_MATRIX_ENTRIES, "matrix entries")
    ):
        values_by_group[key].append(product)
    return {
        key: np.reshape(values, (math.isqrt(len(values)), -1))
        for key, values in values_by_group.items()
    }


def _mean_and_covariance(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean = gram[0, 1:] / gram[0, 0]
    return mean, gram[1:, 1:] / gram[0, 0] - np.outer(mean, mean)


def principal_axes(gram: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and the top ``count`` principal components as unit row vectors.

    Each component's largest-magnitude entry is positive. Components with zero variance are all zeros.
    """
    mean, covariance = _mean_and_covariance(gram)
    variances, components = np.linalg.eigh(covariance)
    variances = variances[::-1][:count]
    components = components.T[::-1][:count]
    signs = np.sign(
        np.take_along_axis(
            components, np.abs(components).argmax(axis=1, keepdims=True), axis=1
        )
    )
    return mean, components * signs * (variances > 1e-9)[:, None]


def _solve_ridge(gram: np.ndarray, num_inputs: int, penalty: float) -> np.ndarray:
    mean, cov = _mean_and_covariance(gram)
    slopes = np.linalg.solve(
        cov[:num_inputs, :num_inputs] + penalty * np.eye(num_inputs),
        cov[:num_inputs, num_inputs:],
    )
    return np.vstack([mean[num_inputs:] - mean[:num_inputs] @ slopes, slopes])


def _squared_error(gram: np.ndarray, coefficients: np.ndarray) -> float:
    residual_weights = np.vstack([coefficients, -np.eye(coefficients.shape[1])])
    return np.trace(residual_weights.T @ gram @ residual_weights)


def fit_ridge(folds: Sequence[np.ndarray], num_inputs: int) -> np.ndarray:
    """Fit a ridge regression of the remaining variables on the first ``num_inputs``.

    Returns one column of coefficients per output, with the intercept first. The penalty is selected
    by cross-validation over ``folds``.
    """
    total_gram = sum(folds)

    def cross_validate(penalty: float) -> float:
        return sum(
            _squared_error(fold, _solve_ridge(total_gram - fold, num_inputs, penalty))
            for fold in folds
        )

    penalty = (
        min(RIDGE_PENALTIES, key=cross_validate)
        if len(folds) > 1
        else max(RIDGE_PENALTIES)
    )
    return _solve_ridge(total_gram, num_inputs, penalty)


def _project_onto_simplex(rows: np.ndarray) -> np.ndarray:
    """Project each row onto the probability simplex, so that it is non-negative and sums to 1."""
    sorted_desc = -np.sort(-rows, axis=1)
    thresholds = (np.cumsum(sorted_desc, axis=1) - 1) / np.arange(1, rows.shape[1] + 1)
    return np.clip(rows - thresholds.max(axis=1, keepdims=True), 0, 1)


def fit_transition_rates(
    gram: np.ndarray, num_inputs: int, max_steps: int = 100_000
) -> np.ndarray:
    """Regress the remaining variables on the first ``num_inputs``, constraining each input's rates to the simplex.

    ``gram`` must not include an intercept term. Uses accelerated projected gradient descent with
    restarts. Stops when the duality gap shows that the squared error is within 0.1% of the optimum,
    and warns if that does not happen within ``max_steps``.
    """
    xtx = gram[:num_inputs, :num_inputs]
    xty = gram[:num_inputs, num_inputs:]
    scale = np.sqrt(np.diag(xtx))
    step_size = 1 / (
        np.linalg.eigvalsh(xtx / np.outer(scale, scale))[-1] * scale[:, None] ** 2
    )
    rates = lookahead = xty / np.maximum(
        xty.sum(axis=1, keepdims=True), np.finfo(float).tiny
    )
    momentum_steps = 0
    for _ in range(max_steps):
        prev_rates = rates
        rates = _project_onto_simplex(lookahead - step_size * (xtx @ lookahead - xty))
        gradient = 2 * (xtx @ rates - xty)
        duality_gap = (gradient * rates).sum() - gradient.min(axis=1).sum()
        if duality_gap <= 1e-3 * _squared_error(gram, rates) + 1e-7:
            break
        momentum_steps = (
            0
            if ((lookahead - rates) * (rates - prev_rates) / step_size).sum() > 0
            else momentum_steps + 1
        )
        lookahead = rates + momentum_steps / (momentum_steps + 3) * (rates - prev_rates)
    else:
        warnings.warn(
            f"The transition rates did not converge in {max_steps} steps.",
            RuntimeWarning,
            stacklevel=2,
        )
    return rates
