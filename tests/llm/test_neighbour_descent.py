from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from rezone.llm import enlarged_lists, neighbour_descent
from rezone.llm.neighbour_descent import NNDescentConfig, embedding_components
from rezone.runtime import materialize
from tests.llm.support import count_rows_by, get_components_and_degrees, create_df


def create_embeddings_df(spark, rows):
    return create_df(
        spark,
        rows,
        vec_id=pa.int64(),
        embedding=pa.list_(pa.float32()),
        label=pa.int32(),
    )


def generate_clustered_vectors(rng, dimensions=24):
    """Generate random vectors with near-duplicate pairs, a cluster much larger than a neighbour list, and a dense arc."""
    base_vectors = rng.standard_normal((300, dimensions))
    near_duplicates = base_vectors[:40] + 0.3 * rng.standard_normal((40, dimensions))
    cluster = base_vectors[50] + 0.15 * rng.standard_normal((130, dimensions))
    angles = np.linspace(0, 2.5, 90)[:, None]
    arc = np.cos(angles) * base_vectors[60] + np.sin(angles) * base_vectors[61]
    return np.concatenate([base_vectors, near_duplicates, cluster, arc]).astype(
        np.float32
    )


def test_degrees_and_components_match_brute_force(spark):
    rng = np.random.default_rng(0)
    vectors = generate_clustered_vectors(rng)
    vectors = np.concatenate([vectors, vectors[:5], vectors[345:348]])
    labels = (rng.random(len(vectors)) < 0.2).astype(int)
    ids = rng.permutation(len(vectors)).tolist()
    unit_vectors = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    edges = np.argwhere(
        np.triu(
            (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels), 1
        )
    ).tolist()
    expected = Counter(
        (vec_id, min_id, degree, vec_id == min_id)
        for vec_id, (min_id, degree) in zip(ids, get_components_and_degrees(ids, edges))
    )

    embeddings_df = create_embeddings_df(
        spark, list(zip(ids, vectors.tolist(), labels.tolist()))
    )
    result_df = embedding_components(
        embeddings_df, settings=NNDescentConfig(cell_size=64, tile_size=40)
    )
    assert (
        count_rows_by(result_df, "vec_id", "component_id", "n_links", "kept")
        == expected
    )
    assert result_df.first().audited_recall == 1


def test_counts_near_duplicate_cluster_without_materializing_all_pairs(
    spark, monkeypatch
):
    cluster_size, row_counts = 2_000, []

    def materialize_and_count(df):
        row_counts.append((materialized_df := materialize(df)).count())
        return materialized_df

    for module in (enlarged_lists, neighbour_descent):
        monkeypatch.setattr(module, "materialize", materialize_and_count)
    vectors = 1 + 0.05 * np.random.default_rng(2).standard_normal((cluster_size, 24))
    embeddings_df = create_embeddings_df(
        spark, [(n, vector, 0) for n, vector in enumerate(vectors.tolist())]
    )
    result_df = embedding_components(
        embeddings_df, settings=NNDescentConfig(tables=4, max_steps=1)
    )
    assert count_rows_by(result_df, "component_id", "n_links") == {
        (0, cluster_size - 1): cluster_size
    }
    assert max(row_counts) < 100 * cluster_size


def test_audit_warns_of_low_recall_when_search_stops_early(spark):
    embeddings_df = create_embeddings_df(
        spark,
        [
            (n, vector, 0)
            for n, vector in enumerate(
                generate_clustered_vectors(np.random.default_rng(1)).tolist()
            )
        ],
    )
    with pytest.warns(RuntimeWarning, match="recall"):
        result_df = embedding_components(
            embeddings_df,
            settings=NNDescentConfig(
                tables=1, cell_size=4, max_steps=0, max_attempts=1
            ),
        )
    assert result_df.first().audited_recall < 0.5


def test_handles_edge_case_vectors(spark):
    unit_x = [1.0, 0.0]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 0.0],
    ]
    singletons = [(vector, 1) for vector in invalid_vectors * 2] + [
        (unit_x, None),
        (unit_x, None),
        (unit_x, 2),
        ([1.0, 0.0, 0.0], 1),
    ]
    rows = [(100 + n, vector, label) for n, (vector, label) in enumerate(singletons)]
    rows += [
        (1, unit_x, 1),
        (1, unit_x, 1),
        (2, [3e38, 1e37], 1),
        (None, [1e-40, 0.0], 1),
        (None, [0.0, 1.0], 1),
    ]
    expected = [(100 + n, 0, 100 + n, True) for n in range(len(singletons))]
    expected += [
        (1, 3, 1, True),
        (1, 3, 1, True),
        (2, 3, 1, False),
        (None, 3, 1, False),
        (None, 0, None, True),
    ]
    result_df = embedding_components(create_embeddings_df(spark, rows))
    assert count_rows_by(
        result_df, "vec_id", "n_links", "component_id", "kept"
    ) == Counter(expected)


def test_empty_table(spark):
    assert embedding_components(create_embeddings_df(spark, [])).count() == 0
