import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, expr, lit

from rezone.llm.scoring import score_documents
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    lower_case,
    generate_text,
    split_words,
)


def get_bit_contexts(text, depth):
    """Yield (bit prefix, preceding bytes in reverse order, bit) for each bit of the text and its end marker."""
    data = b"\xff" * depth + lower_case(text).encode() + b"\xff"
    for offset in range(depth, len(data)):
        bits = f"{data[offset]:08b}"
        yield from (
            (bits[:i], data[offset - depth : offset][::-1], int(bits[i]))
            for i in range(8)
        )


class SequentialContextTree:
    """Reference implementation of context-tree weighting, updated bit by bit with one weight ratio per node."""

    def __init__(self):
        self.counts = defaultdict(lambda: [0, 0])
        self.log_ratios = defaultdict(float)

    def probability(self, bit_prefix, context, bit, learn):
        weighted_prob = None
        for length in range(len(context), -1, -1):
            node = bit_prefix, context[:length]
            node_prob = (self.counts[node][bit] + 0.5) / (sum(self.counts[node]) + 1)
            child_prob = node_prob if weighted_prob is None else weighted_prob
            weight = 1 / (1 + math.exp(min(-self.log_ratios[node], 700)))
            weighted_prob = weight * node_prob + (1 - weight) * child_prob
            if learn:
                self.counts[node][bit] += 1
                self.log_ratios[node] += math.log(node_prob / child_prob)
        return weighted_prob


def brute_force_scores(rows, depth):
    train_texts = [
        text for doc_id, text in rows if doc_id is None or doc_id % 4 != 1 or doc_id < 0
    ]
    tree = SequentialContextTree()
    for text in train_texts:
        for step in get_bit_contexts(text, depth):
            tree.probability(*step, learn=True)
    counts = Counter(
        token
        for text in train_texts
        for token in [*split_words(lower_case(text)), None]
    )
    denominator = counts.total() + Fraction(len(counts) + 1, 2)
    for doc_id, text in rows:
        token_counts = [
            counts[token] for token in [*split_words(lower_case(text)), None]
        ]
        base_score = sum(
            math.log10((count + 0.5) / denominator) for count in token_counts
        )
        score = sum(
            math.log10(tree.probability(*step, learn=False))
            for step in get_bit_contexts(text, depth)
        )
        yield doc_id or 0, len(token_counts), sum(
            count > 0 for count in token_counts
        ), counts.total(), base_score, score


@pytest.mark.parametrize(("depth", "max_broadcast_keys"), [(4, 2**20), (2, 40), (3, 0)])
def test_scores_match_sequential_context_tree_weighting(
    spark, depth, max_broadcast_keys
):
    rng = random.Random(depth)
    rows = [(doc_id, generate_text(rng, 25).title()) for doc_id in range(12)] + [
        r for r in EDGE_CASE_DOCUMENTS if r[0] != 906
    ]
    rows.append((20, "ab" * 700))
    scored_df = score_documents(
        create_documents_df(spark, rows),
        col("doc_id") % 4 == 1,
        depth,
        max_broadcast_keys,
    )
    results = (
        scored_df.fillna(0)
        .select("doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score")
        .collect()
    )
    for actual, expected in zip(
        sorted(map(tuple, results)),
        sorted(brute_force_scores(rows, depth)),
        strict=True,
    ):
        assert actual == pytest.approx(expected, rel=1e-7)


def test_held_out_text_has_fewer_bits_per_byte_than_noise(spark, many_partitions):
    rng = random.Random(1)
    noise = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=2000))
    rows = [(0, generate_text(rng, 300)), (1, noise), (2, generate_text(rng, 200_000))]
    scored_df = score_documents(create_documents_df(spark, rows), expr("doc_id < 2"))
    bits_per_byte = dict(scored_df.select("doc_id", "bits_per_byte").collect())
    assert bits_per_byte[0] < 2.2 and bits_per_byte[1] > 4.7


def test_empty_training_set_gives_eight_bits_per_byte(spark):
    (row,) = score_documents(
        create_documents_df(spark, [(1, "abc")]), lit(True)
    ).collect()
    assert (row.train_tokens, row.n_known, row.base_score) == (
        0,
        0,
        0,
    ) and row.bits_per_byte == pytest.approx(8)


def test_empty_table(spark):
    assert score_documents(create_documents_df(spark, []), lit(False)).count() == 0
