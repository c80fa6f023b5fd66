"""Validate approximate and model-based jobs against brute-force NumPy results and held-out zones."""

import numpy as np
import pytest

from rezone.operators.models.clustering import k_means
from rezone.operators.models.linear_models import fit_transition_rates
from rezone.operators.models.neighbours import nearest_profiles
from rezone.plans import models
from rezone.plans.trends import approx_share_quantiles
from rezone.rules import MAIN_PARTIES
from tests.support import run_reference_query, rows

PROFILES_SCHEMA = "target_id bigint, profile array<double>"


@pytest.fixture(scope="module")
def ballots(medium_dir):
    return run_reference_query(medium_dir, "second_ballots").to_pandas()


@pytest.fixture(scope="module")
def percentages(ballots):
    """Pivot vote percentages to one row per period and target zone, with one column per main party."""
    pivoted = ballots.pivot_table(
        "proportion", ["period", "target_id"], "party", fill_value=0
    )
    return 100 * pivoted[list(MAIN_PARTIES)]


@pytest.fixture(scope="module")
def histories(percentages):
    return percentages.loc[1990:].unstack("period").dropna()


def compute_optimal_k_means_cost(vectors, k):
    rng, costs = np.random.default_rng(1), []
    for _ in range(10):
        centroids = vectors[rng.choice(len(vectors), k, replace=False)]
        for _ in range(60):
            sq_dists = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
            centroids = np.array(
                [
                    vectors[sq_dists.argmin(axis=1) == i].mean(axis=0)
                    for i in set(sq_dists.argmin(axis=1))
                ]
            )
        costs.append(sq_dists.min(axis=1).sum())
    return min(costs)


def test_similar_zones_has_high_recall(spark, medium_dir, histories):
    result = rows(models.similar_zones(spark, medium_dir))
    assert [row[:2] for row in result] == [
        (target, rank) for target in histories.index for rank in range(1, 6)
    ]
    hits = 0
    for target, _, neighbour, distance in result:
        exact_distances = (
            ((histories.drop(target) - histories.loc[target]) ** 2).sum(axis=1)
        ) ** 0.5
        assert distance == pytest.approx(exact_distances[neighbour], abs=1e-6)
        hits += distance <= exact_distances.nsmallest(5).iloc[-1] + 1e-6
    assert hits >= 0.9 * len(result)


def test_exhaustive_search_is_exact_with_duplicates_and_small_blocks(spark):
    vectors = np.random.default_rng(0).normal(size=(200, 4))
    vectors = np.vstack([vectors, np.tile(vectors[0], (100, 1))])
    profiles_df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), PROFILES_SCHEMA
    )
    distances = np.linalg.norm(vectors[:, None] - vectors, axis=2) + np.diag(
        np.full(len(vectors), np.inf)
    )
    result = rows(nearest_profiles(profiles_df, 3, block_size=10))
    assert [row[2] for row in result] == np.argsort(distances, kind="stable")[
        :, :3
    ].ravel().tolist()


def test_nearest_profiles_returns_all_other_zones_when_fewer_than_k(spark):
    profiles_df = spark.createDataFrame(
        [(1, [0.0, 0.0]), (2, [3.0, 4.0])], PROFILES_SCHEMA
    )
    assert rows(nearest_profiles(profiles_df, 5)) == [(1, 1, 2, 5.0), (2, 1, 1, 5.0)]


def test_clustering_cost_is_close_to_best_of_ten_runs(spark, medium_dir, percentages):
    means = percentages.loc[1990:].groupby("target_id").mean()
    result = (
        models.cluster_zone_profiles(spark, medium_dir)
        .toArrow()
        .to_pandas()
        .set_index("target_id")
        .sort_index()
    )
    distances = np.linalg.norm(
        means - means.groupby(result.cluster).transform("mean"), axis=1
    )
    assert result.periods.equals(percentages.loc[1990:].groupby("target_id").size())
    assert set(result.cluster) == set(range(5)) and np.allclose(
        result.distance, distances, atol=1e-6
    )
    assert (distances**2).sum() <= 1.2 * compute_optimal_k_means_cost(
        means.to_numpy(), 5
    )


def test_k_means_finds_small_outlier_cluster_regardless_of_partitioning(spark):
    rng = np.random.default_rng(0)
    vectors = np.vstack(
        [
            rng.normal(size=(3_000, 2)),
            rng.normal(500, size=(3, 2)),
            np.zeros((1_500, 2)),
        ]
    )
    profiles_df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), PROFILES_SCHEMA
    ).checkpoint()
    first, second = (
        rows(k_means(profiles_df.repartition(n), "profile", 3), "target_id", "cluster")
        for n in (1, 7)
    )
    assert first == second
    assert [target for target, cluster in first if cluster == first[3_000][1]] == [
        3_000,
        3_001,
        3_002,
    ]


def test_k_means_cost_on_large_input_is_close_to_best_of_ten_runs(spark):
    rng = np.random.default_rng(3)
    vectors = (
        rng.normal(size=(6_000, 6))
        + rng.normal(scale=3, size=(9, 6))[rng.integers(9, size=6_000)]
    )
    profiles_df = (
        spark.createDataFrame(list(enumerate(vectors.tolist())), PROFILES_SCHEMA)
        .coalesce(2)
        .checkpoint()
    )
    (cost,) = (
        k_means(profiles_df, "profile", 5)
        .selectExpr("sum(distance * distance)")
        .first()
    )
    assert cost <= 1.02 * compute_optimal_k_means_cost(vectors, 5)


def test_model_fitting_warns_when_not_converged(spark):
    vectors = np.random.default_rng(4).random((40, 6))
    with pytest.warns(RuntimeWarning, match="did not converge"):
        k_means(
            spark.createDataFrame(list(enumerate(vectors.tolist())), PROFILES_SCHEMA),
            "profile",
            2,
            max_steps=1,
        )
    with pytest.warns(RuntimeWarning, match="did not converge"):
        fit_transition_rates(vectors.T @ vectors, 3, max_steps=1)


def test_k_means_handles_fewer_distinct_profiles_than_clusters(spark):
    profiles_df = spark.createDataFrame(
        [(1, [1.0]), (2, [1.0]), (3, [4.0])], PROFILES_SCHEMA
    )
    assert rows(k_means(profiles_df, "profile", 5), "distance") == [(0.0,)] * 3


def test_political_axes_match_principal_components(spark, medium_dir, histories):
    centred = (histories - histories.mean()).to_numpy()
    components = np.linalg.svd(centred)[2][:2]
    components *= np.sign(components[[0, 1], np.abs(components).argmax(axis=1)])[
        :, None
    ]
    result = np.array(rows(models.political_axes(spark, medium_dir)))
    assert np.allclose(
        result,
        np.column_stack([histories.index, centred @ components.T]),
        rtol=0,
        atol=1e-4,
    )


def test_transition_rates_are_row_stochastic_and_minimize_squared_error(
    spark, medium_dir, percentages
):
    shares = percentages.assign(other=(100 - percentages.sum(axis=1)).round(9)) / 100
    periods = list(shares.index.unique("period"))
    result = models.voter_transitions(spark, medium_dir).toArrow().to_pandas()
    assert sorted(set(result.period)) == periods[1:]
    for period, transitions in result.groupby("period"):
        before, after = shares.loc[periods[periods.index(period) - 1]].align(
            shares.loc[period], join="inner"
        )
        before = before.loc[:, before.sum() > 0]
        after = after.loc[:, after.sum() > 0]
        rates = transitions.pivot(index="from_party", columns="to_party", values="rate")
        assert rates.shape == (before.shape[1], after.shape[1]) and set(
            transitions.zones
        ) == {len(before)}
        rates = rates.loc[before.columns, after.columns].to_numpy()
        x = before.to_numpy()
        y = after.to_numpy()
        assert rates.min() >= 0 and np.allclose(rates.sum(axis=1), 1)
        # The loss is convex, so its linear approximation at the best simplex vertex is a lower bound on the optimum.
        loss = ((x @ rates - y) ** 2).sum()
        gradient = 2 * x.T @ (x @ rates - y)
        assert (
            loss
            <= 1.05 * (loss - (gradient * rates).sum() + gradient.min(axis=1).sum())
            + 1e-4
        )


def test_predictions_for_held_out_zones_beat_mean_baseline(
    spark, medium_dir, percentages
):
    result = models.predict_party_shares(spark, medium_dir).toArrow().to_pandas()
    complete_ids = percentages.loc[2013:].unstack("period").dropna().index
    actual = result.pivot(index="target_id", columns="party", values="actual")
    assert (
        np.allclose(actual, percentages.loc[2021].loc[complete_ids])
        and (result.fold == result.target_id % 5).all()
    )

    means = [
        result.actual[(result.party == row.party) & (result.fold != row.fold)].mean()
        for row in result.itertuples()
    ]
    assert result.predicted.between(0, 100).all()
    assert (result.predicted - result.actual).abs().mean() <= 0.75 * (
        result.actual - means
    ).abs().mean()


def test_approx_quantiles_are_within_rank_error_tolerance(spark, medium_dir, ballots):
    groups = ballots.dropna(subset="share").groupby(["period", "party"]).share
    result = approx_share_quantiles(spark, medium_dir).collect()
    assert len(result) == groups.ngroups
    for period, party, zone_count, min_share, max_share, *quantiles in result:
        shares = np.sort(groups.get_group((period, party)))
        assert (zone_count, min_share, max_share) == (
            len(shares),
            shares[0],
            shares[-1],
        )
        for level, value in zip((0.2, 0.4, 0.6, 0.8), quantiles):
            assert (
                np.abs(np.flatnonzero(shares == value) + 1 - level * zone_count).min()
                <= 1 + 0.01 * zone_count
            )
