import random
from collections import Counter

import pytest

from rezone.llm.line_dedup import dedup_lines
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    count_rows_by,
    create_documents_df,
    mutate_text,
    lower_case,
    generate_text,
    split_words,
)


def brute_force_line_dedup(rows, threshold_percent):
    seen_word_sets = []
    for doc_id, text in sorted(rows):
        retained_lines = []
        for line in text.split("\n"):
            words = set(split_words(lower_case(line)))
            if not words or not any(
                100 * len(words & other) >= threshold_percent * len(words | other)
                for other in seen_word_sets
            ):
                retained_lines.append(line)
            seen_word_sets.append(words)
        yield doc_id, "\n".join(retained_lines), text.count("\n") + 1 - len(
            retained_lines
        )


def generate_corpus(rng):
    """Generate documents that mix near-duplicate, small-vocabulary and unrelated lines.

    The near-duplicates are skewed: about a third of all lines derive from one base line.
    """
    base_lines = [
        generate_text(rng, num_words, per_line=num_words)
        for num_words in (25, 1, 4, 5, 9, 10, 40, 600)
    ]

    def generate_line():
        draw = rng.random()
        if draw < 0.6:
            return mutate_text(
                rng,
                base_lines[0] if draw < 0.35 else rng.choice(base_lines),
                rng.randrange(5),
            )
        return (
            " ".join(rng.choices("abcdefgHh", k=rng.randrange(9)))
            if draw < 0.8
            else generate_text(rng, 12)
        )

    return [
        (doc_id, "\n".join(generate_line() for _ in range(rng.randint(1, 9))))
        for doc_id in rng.sample(range(900), 250)
    ]


@pytest.mark.parametrize("percent", [80, 55, 100])
def test_line_dedup_matches_brute_force(spark, percent):
    rows = generate_corpus(random.Random(percent))
    result_df = dedup_lines(
        create_documents_df(spark, rows), percent / 100, slot_bits=12
    )
    assert count_rows_by(result_df, "doc_id", "text", "n_removed_lines") == Counter(
        brute_force_line_dedup(rows, percent)
    )


def test_splitting_buckets_and_groups_preserves_all_matches(spark, many_partitions):
    rows = generate_corpus(random.Random(1))
    result_df = dedup_lines(
        create_documents_df(spark, rows), slot_bits=3, tile_tokens=1000
    )
    assert count_rows_by(result_df, "doc_id", "text", "n_removed_lines") == Counter(
        brute_force_line_dedup(rows, 80)
    )


def test_handles_edge_cases_and_preserves_extra_columns(spark):
    rows = EDGE_CASE_DOCUMENTS + [(None, "Zero below"), (1, "again\n\n" * 50_000)]
    expected_changes = {
        "ONE": ("", 1),
        "Zero below": ("", 1),
        rows[-1][1]: ("again" + "\n" * 50_001, 49_999),
    }
    docs_df = create_documents_df(spark, rows)
    result_df = dedup_lines(docs_df)
    assert result_df.columns == [*docs_df.columns, "n_removed_lines"]
    expected = Counter(
        (doc_id, *expected_changes.get(text, (text, 0)), "extra")
        for doc_id, text in rows
    )
    assert (
        count_rows_by(result_df, "doc_id", "text", "n_removed_lines", "cut") == expected
    )


def test_empty_table(spark):
    assert dedup_lines(create_documents_df(spark, []), slot_bits=10).count() == 0
