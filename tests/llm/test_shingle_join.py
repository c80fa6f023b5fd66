import itertools
import random
from collections import Counter

import pytest

from rezone.llm import documents as documents_module
from rezone.llm.shingle_join import drop_near_duplicates, jaccard_components
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    count_rows_by,
    get_components_and_degrees,
    create_documents_df,
    mutate_text,
    lower_case,
    generate_text,
    split_words,
)


def brute_force_shingle_join(rows, width, percent):
    ids, texts = zip(*rows)
    tokenized = [split_words(lower_case(text)) for text in texts]
    sets = [
        {
            tuple(w[start : start + width])
            for start in range(max(len(w) - width + 1, bool(w)))
        }
        for w in tokenized
    ]
    pairs = itertools.combinations(range(len(rows)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    return Counter(
        (doc_id, len(shingles), *stats)
        for doc_id, shingles, stats in zip(
            ids, sets, get_components_and_degrees(ids, edges)
        )
    )


def generate_corpus(rng):
    """Generate near duplicates, sliding windows, texts sharing a passage, near-threshold pairs and edge cases."""
    base_text = generate_text(rng, 120)
    passage = generate_text(rng, 60)
    tokens = generate_text(rng, 400).split()
    texts = [mutate_text(rng, base_text, rng.randrange(4)) for _ in range(150)]
    texts += [" ".join(tokens[start : start + 80]) for start in range(0, 320, 6)]
    texts += [f"{passage} {generate_text(rng, rng.randrange(30))}" for _ in range(50)]
    for n_words in (3, 8, 9, 24, 54, 200, 3000):
        words = generate_text(rng, n_words).split()
        texts += [
            " ".join(words[: len(words) - n_dropped])
            for n_dropped in {0, 1, (n_words - 4) // 5, (n_words - 4) // 5 + 1}
        ]
    return (
        list(zip(rng.sample(range(900), len(texts)), texts))
        + EDGE_CASE_DOCUMENTS
        + [(None, base_text.upper())]
    )


@pytest.mark.parametrize(("width", "percent"), [(5, 80), (2, 50), (5, 100)])
def test_components_and_degrees_match_brute_force(spark, width, percent):
    rows = generate_corpus(random.Random(percent))
    result_df = jaccard_components(
        create_documents_df(spark, rows), width, percent / 100
    )
    assert count_rows_by(
        result_df, "doc_id", "n_shingles", "component_id", "n_links"
    ) == brute_force_shingle_join(rows, width, percent)


def test_trees_spanning_multiple_blocks_preserve_all_edges(spark, many_partitions):
    rows = generate_corpus(random.Random(1))
    result_df = jaccard_components(create_documents_df(spark, rows), block_tokens=700)
    assert count_rows_by(
        result_df, "doc_id", "n_shingles", "component_id", "n_links"
    ) == brute_force_shingle_join(rows, 5, 80)


def test_deduplication_keeps_one_row_per_component_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(documents_module, "MAX_BROADCAST_BYTES", -1)
    long_text = generate_text(random.Random(2), 150_000)
    docs_df = create_documents_df(
        spark, [*EDGE_CASE_DOCUMENTS, (2, long_text), (1, f"{long_text} more")]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert count_rows_by(deduplicated_df, "doc_id", "text") == Counter(
        {*EDGE_CASE_DOCUMENTS, (1, f"{long_text} more")} - {(904, "ONE")}
    )


def test_empty_table(spark):
    assert jaccard_components(create_documents_df(spark, [])).count() == 0
