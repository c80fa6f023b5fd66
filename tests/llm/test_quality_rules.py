import random
import re
from collections import Counter

import pytest

from rezone.llm.quality_rules import (
    COUNT_COLUMNS,
    QualityRule,
    check_quality,
    filter_by_quality,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    count_rows_by,
    create_documents_df,
    generate_text,
    split_words,
)


def brute_force_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    num_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(0)
    rows = [
        (n, "".join(rng.choices(["a ", "a ", "b\n", "#\t\n"], k=n))) for n in range(120)
    ] + EDGE_CASE_DOCUMENTS
    rows += [(1000, "a " * 8), (1001, "a " * 9), (1002, generate_text(rng, 50_000) * 2)]
    expected = Counter(
        (doc_id, *brute_force_quality_metrics(text)) for doc_id, text in rows
    )
    assert (
        count_rows_by(
            check_quality(create_documents_df(spark, rows)), "doc_id", *COUNT_COLUMNS
        )
        == expected
    )


def test_low_quality_texts_fail_expected_rules(spark):
    clean_text = generate_text(random.Random(1), 120)
    failing_text_by_rule = {
        "n_words": " ".join(clean_text.split()[:19]),
        "repeat_word_ratio": f"{clean_text} {clean_text}",
        "mean_word_length": clean_text.replace(" ", "x" * 9 + " "),
        "symbol_ratio": clean_text.replace(" ", "# "),
        "capital_ratio": clean_text.upper(),
        "letterless_word_ratio": clean_text.replace(" ", " 1234 "),
        "stop_word_ratio": " ".join(
            word for word in clean_text.split() if len(word) > 3
        ),
        "dup_line_ratio": clean_text.replace("\n", "\nsee more\nsee more\n"),
        "bullet_line_ratio": "• " + clean_text.replace("\n", "\n• "),
        "ellipsis_line_ratio": clean_text.replace("\n", "...\n"),
    }
    docs_df = create_documents_df(
        spark, list(enumerate([clean_text, *failing_text_by_rule.values()]))
    )
    failed_rules = dict(
        check_quality(docs_df).select("doc_id", "failed_rules").collect()
    )
    assert failed_rules[0] == [] and all(
        rule in failed_rules[doc_id]
        for doc_id, rule in enumerate(failing_text_by_rule, 1)
    )
    assert filter_by_quality(docs_df).collect() == docs_df.where("doc_id = 0").collect()


def test_rules_are_configurable(spark):
    docs_df = create_documents_df(spark, [(1, "a b"), (2, "a b c"), (3, None)])
    assert set(
        count_rows_by(
            filter_by_quality(docs_df, [QualityRule("n_words", highest=2)]), "doc_id"
        )
    ) == {(1,), (3,)}
    assert filter_by_quality(docs_df, []).count() == 3
    with pytest.raises(ValueError, match="beauty"):
        check_quality(docs_df, [QualityRule("beauty", lowest=1)])


def test_plan_has_no_shuffle_or_python_udfs(spark):
    plan = (
        check_quality(create_documents_df(spark, EDGE_CASE_DOCUMENTS))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search("Exchange|Python|Arrow", plan)


def test_empty_table(spark):
    assert check_quality(create_documents_df(spark, [])).count() == 0
