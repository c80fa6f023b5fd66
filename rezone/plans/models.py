"""Voting models for the target zones, which require consistent boundaries across elections."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rezone.functions.literals import sql_literal
from rezone.functions.vectors import dot_sql
from rezone.operators.models.clustering import k_means
from rezone.operators.models.linear_models import (
    cross_products,
    fit_ridge,
    fit_transition_rates,
    principal_axes,
)
from rezone.operators.models.neighbours import MAX_PIVOTS, nearest_profiles
from rezone.operators.models.profiles import (
    election_profiles,
    history_profiles,
    mean_profiles,
    with_previous,
)
from rezone.plans.inputs import RestatementInputs
from rezone.rules import SECOND_BALLOT
from rezone.runtime import materialize
from rezone.sources.tables import main_parties

# Election periods used as features, followed by the period to predict.
PREDICTION_PERIODS = (2013, 2017, 2021)
NUM_FOLDS = 5


def _load_election_profiles(
    spark: SparkSession, data_dir: str, parties: Sequence[str] | None
) -> tuple[RestatementInputs, DataFrame]:
    inputs = RestatementInputs.load(spark, data_dir, SECOND_BALLOT)
    return inputs, election_profiles(
        inputs.votes(), parties or inputs.rules.main_parties
    )


def _load_history_profiles(
    spark: SparkSession, data_dir: str, parties: Sequence[str] | None
) -> DataFrame:
    """Load voting profiles spanning all elections in which every state voted."""
    inputs, profiles_df = _load_election_profiles(spark, data_dir, parties)
    start_period = inputs.rules.coverage.everyone_from
    return history_profiles(
        profiles_df,
        [period for period in inputs.calendar.periods if period >= start_period],
    )


def similar_zones(
    spark: SparkSession,
    data_dir: str,
    neighbours: int = 5,
    thoroughness: float = 0.4,
    max_pivots: int = MAX_PIVOTS,
    parties: Sequence[str] | None = None,
) -> DataFrame:
    """Find each target zone's nearest neighbours by voting history since 1990.

    The default ``thoroughness`` gives about 99% recall; 1 makes the search exact.
    ``max_pivots`` limits the number of pivot profiles broadcast to partition the search space into cells.
    """
    return nearest_profiles(
        _load_history_profiles(spark, data_dir, parties),
        neighbours,
        thoroughness,
        max_pivots=max_pivots,
    )


def cluster_zone_profiles(
    spark: SparkSession,
    data_dir: str,
    clusters: int = 5,
    parties: Sequence[str] | None = None,
) -> DataFrame:
    """Cluster the target zones with k-means on the main parties' mean vote shares since 1990."""
    inputs, profiles_df = _load_election_profiles(spark, data_dir, parties)
    mean_profiles_df = mean_profiles(
        profiles_df.where(f"period >= {inputs.rules.coverage.everyone_from}")
    )
    return k_means(materialize(mean_profiles_df), "profile", clusters).drop("profile")


def political_axes(
    spark: SparkSession, data_dir: str, parties: Sequence[str] | None = None
) -> DataFrame:
    """Project each target zone's voting history since 1990 onto the first two principal components."""
    history_df = materialize(_load_history_profiles(spark, data_dir, parties))
    score_exprs = ["0D", "0D"]
    for gram_matrix in cross_products(history_df, "profile").values():
        mean, axes = principal_axes(gram_matrix, count=2)
        score_exprs = [
            f"{dot_sql('profile', sql_literal(axis))} - {sql_literal(mean @ axis)}"
            for axis in axes
        ]
    return history_df.selectExpr(
        "target_id", *(f"{expr} AS axis_{n}" for n, expr in enumerate(score_exprs, 1))
    )


def voter_transitions(
    spark: SparkSession, data_dir: str, parties: Sequence[str] | None = None
) -> DataFrame:
    """Estimate vote transition rates between parties across consecutive elections.

    Uses ecological regression over the zones, with rates constrained to [0, 1]. The results describe
    areas, not individual voters.
    """
    inputs, profiles_df = _load_election_profiles(spark, data_dir, parties)
    party_groups = (*main_parties(spark, data_dir, parties), "other")
    proportions_df = profiles_df.selectExpr(
        "*", "transform(array_append(profile, rest), p -> p / 100) AS parts"
    )
    lagged_df = with_previous(proportions_df, inputs.calendar, "parts").where(
        "previous_parts IS NOT NULL"
    )

    rows = []
    for period, gram_matrix in cross_products(
        lagged_df, "concat(previous_parts, parts)", group="period"
    ).items():
        active_idx = np.flatnonzero(gram_matrix[0, 1:] > 0)
        from_idx, to_idx = active_idx[active_idx < len(party_groups)], active_idx[
            active_idx >= len(party_groups)
        ] - len(party_groups)
        rates = fit_transition_rates(
            gram_matrix[np.ix_(active_idx + 1, active_idx + 1)], len(from_idx)
        )
        rows += [
            (
                period,
                party_groups[from_idx[i]],
                party_groups[to_idx[j]],
                round(gram_matrix[0, 0]),
                float(rate),
            )
            for (i, j), rate in np.ndenumerate(rates)
        ]
    schema = StructType.fromDDL(
        "period int, from_party string, to_party string, zones bigint, rate double"
    )
    columns = {name: [row[i] for row in rows] for i, name in enumerate(schema.names)}
    return spark.createDataFrame(pa.table(columns), schema)


def predict_party_shares(
    spark: SparkSession, data_dir: str, parties: Sequence[str] | None = None
) -> DataFrame:
    """Return out-of-fold predictions of each zone's latest vote shares from its earlier results.

    Zones are assigned to folds by ID. Each fold is predicted by a ridge regression trained on the other folds.
    """
    parties = main_parties(spark, data_dir, parties)
    _, profiles_df = _load_election_profiles(spark, data_dir, parties)
    history_df = history_profiles(profiles_df, PREDICTION_PERIODS)
    history_df = materialize(
        history_df.selectExpr("*", f"int(pmod(target_id, {NUM_FOLDS})) AS fold")
    )
    num_features = len(parties) * (len(PREDICTION_PERIODS) - 1)

    gram_by_fold = cross_products(history_df, "profile", group="fold")
    fold_coefficients = []
    for fold in range(NUM_FOLDS):
        train_matrices = [
            matrix for other_fold, matrix in gram_by_fold.items() if other_fold != fold
        ]
        fold_coefficients.append(
            fit_ridge(train_matrices, num_features).T if train_matrices else None
        )

    coefficients_sql = f"CAST({sql_literal(fold_coefficients)} AS array<array<array<double>>>)[fold][party_no]"
    return (
        history_df.selectExpr(
            "*", f"concat(array(1D), slice(profile, 1, {num_features})) AS known"
        )
        .selectExpr("*", f"posexplode({sql_literal(parties)}) AS (party_no, party)")
        .selectExpr("*", f"{dot_sql('known', coefficients_sql)} AS raw")
        .selectExpr(
            "target_id",
            "party",
            "fold",
            f"profile[{num_features} + party_no] AS actual",
            "CASE WHEN raw < 0 THEN 0 WHEN raw > 100 THEN 100 ELSE round(raw, 6) END AS predicted",
        )
    )
