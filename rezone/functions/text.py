"""Text normalization: slugs, display names and ordered rewrite rules."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    expr,
    lit,
    lower,
    regexp_replace,
    replace,
    split,
    substr,
    substring,
    transform,
    translate,
    upper,
)

from rezone.functions.literals import sql_literal

# Ordered (pattern, replacement) pairs of literal strings.
AliasRules = Sequence[tuple[str, str]]

# German letters that are transliterated as digraphs in slugs.
_DIGRAPHS = {"ä": "ae", "ö": "oe", "ü": "ue", "ß": "ss"}

# Translation table from the remaining accented Latin-1 letters to their base letters.
_ACCENTED_CHARS = "àáâãåçèéêëìíîïñòóôõøùúûýÿ"
_UNACCENTED_CHARS = "aaaaaceeeeiiiinooooouuuyy"


def slugify(text: Column | str, mark_digraphs: bool = False) -> Column:
    """Convert ``text`` to an ASCII slug, e.g. ``Café – 5%`` becomes ``cafe_5``.

    ``mark_digraphs`` writes ``ö`` as ``o|e``, so that a search can match both ``o`` and ``oe``.
    """
    slug = translate(lower(text), "| " + _ACCENTED_CHARS, "__" + _UNACCENTED_CHARS)
    replacements = {
        letter: "|".join(digraph) if mark_digraphs else digraph
        for letter, digraph in _DIGRAPHS.items()
    }
    for letter, replacement in {**replacements, "æ": "ae"}.items():
        slug = replace(slug, lit(letter), lit(replacement))
    return regexp_replace(regexp_replace(slug, r"[^a-z0-9_|\s]", ""), "__+", "_")


def clean_zone_name(name: Column | str) -> Column:
    """Trim and title-case a name, also capitalizing after hyphens and brackets."""
    trimmed = regexp_replace(name, r"(?U)\A\s+|\s+\z", "")
    words = split(trimmed, r"(?<=[^\p{L}\p{Nd}\p{M}])")
    return array_join(transform(words, _capitalize), "")


def _capitalize(word: Column) -> Column:
    return concat(upper(substring(word, 1, 1)), lower(substr(word, lit(2))))


def rewrite_first_matches(text: Column, rules: Iterable[tuple[str, str]]) -> Column:
    """Apply (regex, replacement) rules in order, replacing only the first match of each."""
    for pattern, replacement in rules:
        text = regexp_replace(
            text, rf"(?s)(?:{pattern})(?<rest>.*)", replacement + "${rest}"
        )
    return text


def _fold_rules_sql(rules: AliasRules, initial_value: str, merge: str) -> str:
    return f"aggregate(CAST({sql_literal(rules)} AS array<array<string>>), {initial_value}, {merge})"


def canonical_party_sql(code: str, rules: AliasRules, whole_code: bool = False) -> str:
    """Return :func:`canonical_party` as a SQL string for use inside a larger expression."""
    apply_rule = (
        "if(code = rule[0], rule[1], code)"
        if whole_code
        else "replace(code, rule[0], rule[1])"
    )
    return _fold_rules_sql(rules, code, f"(code, rule) -> {apply_rule}")


def canonical_party(code: str, rules: AliasRules, whole_code: bool = False) -> Column:
    """Canonicalize a party code by applying each alias rule to the output of the previous one.

    A rule replaces every occurrence of its pattern, including substrings of a longer code. With
    ``whole_code``, the pattern must match the entire code.
    """
    return expr(canonical_party_sql(code, rules, whole_code))


def count_matching_rules(code: str, rules: AliasRules) -> Column:
    """Count the rules that match when applied sequentially, as in :func:`canonical_party`."""
    merge = """(so_far, rule) -> struct(
        replace(so_far.code, rule[0], rule[1]) AS code,
        so_far.fired + int(contains(so_far.code, rule[0])) AS fired)"""
    return expr(
        _fold_rules_sql(rules, f"struct({code} AS code, 0 AS fired)", merge) + ".fired"
    )
