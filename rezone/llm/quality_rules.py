"""Filter low-quality documents with threshold rules compiled into one Spark expression (no shuffle or Python UDF)."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    concat_ws,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from rezone.llm.expressions import let


@dataclass(frozen=True)
class QualityRule:
    """Inclusive bounds on a quality ``signal``, enforced for texts with at least ``from_words`` words."""

    signal: str
    lowest: float = float("-inf")
    highest: float = float("inf")
    from_words: int = 0


RULES = (
    QualityRule("n_words", lowest=20),
    QualityRule("repeat_word_ratio", highest=0.3),
    QualityRule("mean_word_length", lowest=3, highest=10),
    QualityRule("symbol_ratio", highest=0.1),
    QualityRule("capital_ratio", highest=0.4),
    QualityRule("letterless_word_ratio", highest=0.4),
    QualityRule("stop_word_ratio", lowest=0.01, from_words=50),
    QualityRule("dup_line_ratio", highest=0.5),
    QualityRule("bullet_line_ratio", highest=0.9),
    QualityRule("ellipsis_line_ratio", highest=0.5),
)

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    the of and to a in is that it for on was as with be by at this from are have not or an
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine
    de la le et les en un une du que pour dans qui par sur au est
    el y los se del las por con no una para es su al
    """.split())

REPEAT_WINDOW = 8
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_WHITESPACE_CHARS = r"\x20\x09-\x0D"


def _words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by n-grams of ``REPEAT_WINDOW`` words that occur more than once."""

    def ngram_at(start: Column) -> Column:
        return concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_WINDOW))
        )

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                get(sorted_entries, i - 1)["window"],
                get(sorted_entries, i + 1)["window"],
            )

        return sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def count_repeated_words(ngrams: Column) -> Column:
        entries = transform(
            ngrams,
            lambda ngram, start: struct(ngram.alias("window"), start.alias("start")),
        )
        has_duplicates = size(array_distinct(ngrams)) < size(ngrams)
        return when(
            has_duplicates,
            let(let(sort_array(entries), find_duplicate_starts), count_covered_words),
        ).otherwise(0)

    ngrams = transform(sequence(lit(0), size(words) - REPEAT_WINDOW), ngram_at)
    return when(
        size(words) > REPEAT_WINDOW, let(ngrams, count_repeated_words)
    ).otherwise(0)


def _compute_counts(text: Column, stop_words: Collection[str]) -> Column:
    """Return a struct of word, character and line counts for a non-null text."""
    stop_word_variants = sorted(
        {variant for word in stop_words for variant in (word, word.capitalize())}
    )

    def count_matches(items: Column, pattern: str) -> Column:
        return size(F.filter(items, lambda item: item.rlike(pattern)))

    def build_counts(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _words_in_repeated_windows(words),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_letterless_words": size(words) - count_matches(words, r"\p{L}"),
            "n_stop_words": size(
                F.filter(words, lambda word: word.isin(stop_word_variants))
            ),
            "n_lines": size(lines),
            "n_bullet_lines": count_matches(
                lines, rf"^[{_WHITESPACE_CHARS}]*+[-*•‣◦][{_WHITESPACE_CHARS}]"
            ),
            "n_ellipsis_lines": size(
                F.filter(
                    lines, lambda line: line.substr(-8, 8).rlike(r"(\.\.\.|…)\s*$")
                )
            ),
        }
        return struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    words = array_remove(split(text, f"[{_WHITESPACE_CHARS}]"), "")
    lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]")
    )
    return let(struct(words.alias("words"), lines.alias("lines")), build_counts)


def _compute_signals(counts: Column) -> dict[str, Column]:
    """Return the signals that rules can reference, by name. Ratios are null for a text with no words."""
    ratios = {
        "mean_word_length": ("word_chars", "n_words"),
        "repeat_word_ratio": ("n_repeat_words", "n_words"),
        "symbol_ratio": ("n_symbols", "n_words"),
        "capital_ratio": ("n_capitals", "word_chars"),
        "letterless_word_ratio": ("n_letterless_words", "n_words"),
        "stop_word_ratio": ("n_stop_words", "n_words"),
        "dup_line_ratio": ("n_dup_lines", "n_lines"),
        "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
        "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
    }
    count_signals = {name: counts[name] for name in COUNT_COLUMNS}
    return count_signals | {
        name: try_divide(counts[num], counts[denom])
        for name, (num, denom) in ratios.items()
    }


def quality_report(
    text: Column,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> Column:
    """Return a struct of all quality signals plus ``failed_rules``, the names of those that are out of bounds.

    Words are delimited by ASCII whitespace, and blank lines are not counted.
    Null text is treated as empty. A null signal never fails a rule.
    """

    def build_report(counts: Column) -> Column:
        signals = _compute_signals(counts)
        if unknown := sorted({rule.signal for rule in rules} - set(signals)):
            raise ValueError(f"Unknown signals {unknown}; choose from {list(signals)}.")
        failures = [
            when(
                (counts["n_words"] >= rule.from_words)
                & ~signals[rule.signal].between(rule.lowest, rule.highest),
                rule.signal,
            )
            for rule in rules
        ]
        failed_rules = array_compact(array(*failures).cast("array<string>"))
        return struct(
            *(value.alias(name) for name, value in signals.items()),
            failed_rules.alias("failed_rules"),
        )

    return let(_compute_counts(coalesce(text, lit("")), stop_words), build_report)


def check_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return ``doc_id``, the ``quality_report`` fields and a ``kept`` flag for every row, including duplicates."""
    reports = docs.select(
        "doc_id", inline(array(quality_report(docs["text"], rules, stop_words)))
    )
    return reports.withColumn("kept", size("failed_rules") == 0)


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows whose ``text`` passes every rule, unchanged. The default rules drop null and empty texts."""
    return docs.where(
        size(quality_report(docs["text"], rules, stop_words)["failed_rules"]) == 0
    )
