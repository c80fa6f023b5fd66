"""Synthetic test corpora and pure-Python reference implementations shared by the operator tests."""

from __future__ import annotations

import random
import re
import string
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ka to mi ra ne su lo pe vi da chu be ro fa gi zé".split()

# Column names the operators use internally, added to inputs to test for name collisions.
CLASHING_COLUMNS = (
    "row_no",
    "doc_order",
    "text_hash",
    "cut",
    "size",
    "key",
    "count",
    "group",
    "first",
    "kept",
    "a.b",
)

EDGE_CASE_DOCUMENTS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c "),
    (903, "one"),
    (904, "ONE"),
    (905, "Ünï\xa0code\u2003stays 日本語 😀 \x00 \x1f\n\nlast line\n"),
    (906, "x" * 5000 + " " + "x" * 5001),
    (907, "a row that is there twice over"),
    (907, "a row that is there twice over"),
    (908, "one id with this text"),
    (908, "the same id, another wording"),
    (None, "nobody gave this text a number"),
    (None, None),
    (-5, "below zero"),
]


def generate_text(rng: random.Random, num_words: int, per_line: int = 12) -> str:
    """Generate text that mixes random pseudo-words with English stop words."""
    words = [
        (
            rng.choice(["the", "of", "and", "to"])
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + per_line])
        for start in range(0, num_words, per_line)
    )


def mutate_text(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply random word substitutions, insertions and deletions to the text."""
    words = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        new_word = f"edit{rng.randrange(30)}"
        words[index] = rng.choice([new_word, f"{words[index]} {new_word}", ""])
    return " ".join(words)


def create_df(
    spark: SparkSession, rows: Sequence[tuple], **column_types: pa.DataType
) -> DataFrame:
    """Create a DataFrame from the rows and append all ``CLASHING_COLUMNS``."""
    columns = {
        name: pa.array([row[index] for row in rows], dtype)
        for index, (name, dtype) in enumerate(column_types.items())
    }
    extra_columns = {
        name: pa.array(["extra"] * len(rows), pa.string()) for name in CLASHING_COLUMNS
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).coalesce(3)


def create_documents_df(
    spark: SparkSession, rows: Sequence[tuple[int | None, str | None]]
) -> DataFrame:
    return create_df(spark, rows, doc_id=pa.int64(), text=pa.string())


def lower_case(text: str | None) -> str:
    return (text or "").translate(_LOWER_CASE)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def count_rows_by(df: DataFrame, *columns: str) -> Counter:
    """Count the rows for each distinct combination of values in the given columns."""
    return Counter(map(tuple, df.select(*columns).collect()))


def get_components_and_degrees(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list[tuple[int | None, int]]:
    """Return (minimum ID in the connected component, degree) for each row, given edges between row indices."""
    components = [{row} for row in range(len(ids))]
    degrees = Counter()
    for a, b in edges:
        degrees.update((a, b))
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for row in merged:
                components[row] = merged
    component_ids = [
        min((ids[row] for row in component if ids[row] is not None), default=None)
        for component in components
    ]
    return [
        (component_id, degrees[row]) for row, component_id in enumerate(component_ids)
    ]


def generate_edge_case_texts(rng: random.Random, num_texts: int) -> list[str]:
    """Generate random strings from fragments that a tokenizer's split pattern treats specially."""
    whitespace_and_controls = "   \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u3000\x00"
    fragments = [
        *whitespace_and_controls,
        *"aZé9'!…«日😀▁",
        "'s",
        "'ll",
        "<|endoftext|>",
        "<unk>",
    ]
    return [
        "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(num_texts)
    ]
