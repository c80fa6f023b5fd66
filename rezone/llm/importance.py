"""Select documents that resemble a target by importance resampling (Xie, Santurkar, Ma and Liang, 2023).

Two hashed bag-of-n-grams models are fitted, one on the target and one on all raw text. A document's
importance weight is its likelihood ratio under the two models. Taking the top ``k`` by log weight plus
Gumbel noise samples without replacement in proportion to the weights.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, lit, log, pmod, xxhash64

from rezone.llm.arrays import columns_to_numpy, mix64, concat_ranges, reduce_lists
from rezone.llm.documents import DOCUMENT_KEY, document_key, join_document_results
from rezone.llm.slot_counts import count_slots
from rezone.llm.splitting import with_exclusive_prefix_sum
from rezone.llm.words import HashedWords, text_spans
from rezone.runtime import materialize

_REPEAT_BUCKET = 0
_WORDS_PER_CHUNK = 1024

# Use a bucket's observed target count only if it differs from the expected count by more than
# both this many standard deviations and this fraction of the expected count.
_MIN_DEVIATIONS, _MIN_DEPARTURE = 5, 0.3


@dataclass(frozen=True)
class ResamplingConfig:
    """Configuration for importance weighting and sampling.

    The target model is fitted on at most ``max_target_docs`` ids, sampled by hash; the raw model uses all documents.
    If ``k`` is unset, it defaults to the number of documents about as likely under the target model as the raw one:
    those with a log weight of at least ``-(slack + slack_per_word * n_words)``.
    """

    k: int | None = None
    buckets: int = 2**16
    max_target_docs: int = 500_000
    slack: float = 10.0
    slack_per_word: float = 0.05
    seed: int = 0


def _extract_hashed_features(
    texts: pa.Array, num_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return three rows of bucket ids (word, bigram ending at the word, word shape) and per-text word offsets.

    A bag of n-grams cannot detect repetitive text. To capture it, from the third occurrence of a trigram in a
    chunk of ``_WORDS_PER_CHUNK`` words onwards, its word and bigram features map to the shared ``_REPEAT_BUCKET``.
    """
    words = HashedWords(texts, fold_case=False)
    offsets = words.by_text()

    def extend_ngrams(ngrams: np.ndarray) -> np.ndarray:
        prefixes = np.concatenate([np.zeros(1, np.uint64), ngrams])
        prefixes[offsets] = 0
        return mix64(prefixes[:-1] * np.uint64(3) + words.hashes)

    bigrams = extend_ngrams(words.hashes)
    chunk_ids = np.cumsum(
        concat_ranges(0, np.diff(offsets)) % _WORDS_PER_CHUNK == 0, dtype=np.uint64
    )
    trigrams = extend_ngrams(bigrams) + chunk_ids
    order = np.argsort(trigrams)
    sorted_trigrams = trigrams[order]
    features = (
        (np.stack([words.hashes, bigrams, mix64(words.shapes())]) >> 32)
        * np.uint64(num_buckets - 1)
        >> 32
    ) + 1
    features[:2, order[2:][sorted_trigrams[2:] == sorted_trigrams[:-2]]] = (
        _REPEAT_BUCKET
    )
    return features.view(np.int64), offsets


def _log_ratios(raw_counts: np.ndarray, target_counts: np.ndarray) -> np.ndarray:
    """Compute the log ratio of target to raw probability for each bucket.

    Sampling noise in the target counts would accumulate over a text and penalise long documents, so
    buckets without a significant difference share a single ratio.
    """
    if not target_counts.any():
        return np.zeros(len(raw_counts))
    smoothed = raw_counts + 0.5
    is_inlier = np.ones(len(raw_counts), bool)
    for _ in range(3):
        rate = (target_counts[is_inlier].sum() + 1) / (raw_counts[is_inlier].sum() + 1)
        expected = rate * smoothed
        is_inlier = np.abs(target_counts - expected) <= np.maximum(
            _MIN_DEVIATIONS * np.sqrt(expected), _MIN_DEPARTURE * expected
        )
    denoised = np.where(is_inlier, expected, target_counts + 0.5 * rate)
    return np.log(denoised / denoised.sum()) - np.log(smoothed / smoothed.sum())


def _fit_log_ratios(
    docs: DataFrame, target_ids: DataFrame, config: ResamplingConfig
) -> np.ndarray:
    ids = target_ids.select("doc_id").dropna().distinct()
    fraction = min(1.0, config.max_target_docs / max(ids.count(), 1))
    sample_hash = pmod(xxhash64("doc_id", lit(config.seed)), lit(2**53))
    sample = (
        ids.where(sample_hash < fraction * 2**53)
        .orderBy(sample_hash)
        .limit(config.max_target_docs)
    )
    labelled = docs.select("doc_id", "text").join(
        broadcast(sample.withColumn("target", lit(1))), "doc_id", "left"
    )

    def extract_slots(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        (in_target,) = columns_to_numpy(batch, "target")
        for span in text_spans(batch["text"]):
            features, offsets = _extract_hashed_features(
                batch["text"][span], config.buckets
            )
            yield (
                features + np.repeat(in_target[span] * config.buckets, np.diff(offsets))
            ).ravel()

    other_counts, target_counts = count_slots(
        labelled.drop("doc_id").fillna(0), extract_slots, 2 * config.buckets
    ).reshape(2, -1)
    return _log_ratios(other_counts + target_counts, target_counts)


def _compute_importance_weights(
    docs: DataFrame, target_ids: DataFrame, config: ResamplingConfig
) -> DataFrame:
    """Return ``doc_id``, the document key, ``n_words`` and ``log_weight`` for every row."""
    log_ratios = docs.sparkSession.sparkContext.broadcast(
        _fit_log_ratios(docs, target_ids, config)
    )

    def compute_weights(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for span in text_spans(batch["text"]):
                features, offsets = _extract_hashed_features(
                    batch["text"][span], config.buckets
                )
                log_weights = reduce_lists(
                    np.add, log_ratios.value.take(features).sum(axis=0), offsets
                )
                keys = batch[span].drop_columns("text")
                yield keys.append_column("n_words", np.diff(offsets)).append_column(
                    "log_weight", log_weights
                )

    texts = docs.select("doc_id", *document_key(docs), "text")
    schema = (
        texts.drop("text")
        .schema.toNullable()
        .add("n_words", "long")
        .add("log_weight", "double")
    )
    return materialize(texts.mapInArrow(compute_weights, schema))


def _sample_top_k(weights: DataFrame, config: ResamplingConfig) -> DataFrame:
    """Apply Gumbel top-k sampling and return each distinct document's key, 1-based ``rank`` and ``kept`` flag."""
    deduplicated = weights.groupBy(*DOCUMENT_KEY, "n_words").agg(
        F.max("log_weight").alias("log_weight")
    )
    k = config.k
    if k is None:
        k = deduplicated.where(
            -col("log_weight") <= config.slack + config.slack_per_word * col("n_words")
        ).count()
    uniform = (
        pmod(xxhash64(*DOCUMENT_KEY, lit(config.seed)), lit(2**52)) + 0.5
    ) / 2**52
    perturbed = deduplicated.select(
        *DOCUMENT_KEY, (col("log_weight") - log(-log(uniform))).alias("noisy")
    )
    ranked = with_exclusive_prefix_sum(
        perturbed, [], [desc("noisy"), *DOCUMENT_KEY], lit(1), "ahead"
    )
    return ranked.select(
        *DOCUMENT_KEY,
        (col("ahead") + 1).alias("rank"),
        (col("ahead") < k).alias("kept"),
    )


def resample_documents(
    docs: DataFrame,
    target_ids: DataFrame,
    config: ResamplingConfig = ResamplingConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``log_weight``, the sampling ``rank`` and a ``kept`` flag for every row.

    The target is the set of documents whose ``doc_id`` is in ``target_ids``. The log weight is 0 for null or empty
    text, and for all rows if the target is empty. Noise is derived from a hash of id, text and seed, so it is
    deterministic across retries. Duplicate rows count as one document and get the same result.
    """
    weights = _compute_importance_weights(docs, target_ids, config)
    results = weights.join(_sample_top_k(weights, config), list(DOCUMENT_KEY))
    return results.select("doc_id", "n_words", "log_weight", "rank", "kept")


def keep_resampled(
    docs: DataFrame,
    target_ids: DataFrame,
    config: ResamplingConfig = ResamplingConfig(),
) -> DataFrame:
    """Return the input rows selected by ``resample_documents``, unchanged."""
    rejected = _sample_top_k(
        _compute_importance_weights(docs, target_ids, config), config
    ).where("NOT kept")
    return join_document_results(docs, rejected.select(*DOCUMENT_KEY), "left_anti")[0]
