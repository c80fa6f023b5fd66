import math
import random

import pytest

from rezone.llm.importance import ResamplingConfig, keep_resampled, resample_documents
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    count_rows_by,
    create_documents_df,
    generate_text,
)


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a synthetic corpus: prose (IDs 0-199), three kinds of low-quality text (200-259) and edge cases."""
    rng = random.Random(0)
    corruptions = (
        str.upper,
        lambda text: text.replace(" ", "$$ "),
        lambda text: f"{text.split()[0]} " * 90,
    )
    rows = [(n, generate_text(rng, rng.randint(3, 300))) for n in range(200)] + [
        (199, generate_text(rng, 100_000))
    ]
    rows += [(200 + n, corruptions[n % 3](generate_text(rng, 400))) for n in range(60)]
    return create_documents_df(spark, rows + EDGE_CASE_DOCUMENTS)


def ids(spark, *range_args):
    return spark.range(*range_args).toDF("doc_id")


def test_keeps_unlabelled_prose_and_drops_low_quality_text(spark, corpus):
    results = resample_documents(corpus, ids(spark, 0, 200, 2)).collect()
    assert len(results) == corpus.count()
    assert {row.doc_id for row in results if not row.kept} == set(range(200, 260))
    assert {row.log_weight for row in results if row.n_words == 0} == {0.0}
    assert len({row for row in results if row.doc_id == 907}) == 1


def test_samples_exactly_k_regardless_of_partitioning(spark, corpus, many_partitions):
    config = ResamplingConfig(k=50, max_target_docs=60)
    results = resample_documents(corpus, ids(spark, 150), config).distinct().collect()
    assert sorted(row.rank for row in results if row.kept) == list(range(1, 51))
    sampled_df = keep_resampled(corpus.repartition(5), ids(spark, 150), config)
    assert sampled_df.columns == corpus.columns
    assert set(count_rows_by(sampled_df, "doc_id")) == {
        (row.doc_id,) for row in results if row.kept
    }


def test_samples_documents_in_proportion_to_weight(spark):
    docs_df = create_documents_df(
        spark, [(n, "red" if n < 10_000 else "blue") for n in range(20_000)]
    )
    result_df = resample_documents(
        docs_df, ids(spark, 2_000, 12_000), ResamplingConfig(k=1_000)
    )
    counts_by_log_weight = {
        row.log_weight: row["count"]
        for row in result_df.where("kept").groupBy("log_weight").count().collect()
    }
    # "red" is four times as likely as "blue" in the target, and counts as both a unigram and a bigram.
    assert math.exp(
        max(counts_by_log_weight) - min(counts_by_log_weight)
    ) == pytest.approx(16, rel=0.01)
    assert counts_by_log_weight[max(counts_by_log_weight)] == pytest.approx(
        1_000 * 16 / 17, abs=25
    )


def test_empty_target_keeps_all_documents(spark, corpus):
    assert set(
        count_rows_by(resample_documents(corpus, ids(spark, 0)), "log_weight", "kept")
    ) == {(0.0, True)}


def test_empty_table(spark):
    assert (
        resample_documents(create_documents_df(spark, []), ids(spark, 3)).count() == 0
    )
