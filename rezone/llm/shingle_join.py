"""Cluster near-duplicate documents with an exact Jaccard similarity join on their word shingles.

Identical sets are deduplicated first. Two lossless filters then decide which distinct sets share a
signature tree, and ``signature_trees`` finds every match within each tree:

- A set is pruned if too many of its shingles are unique to it for any match to be possible. For most sets,
  a fixed range of hash values is enough to prove this; the rest proceed with their full shingle sets.
- Prefix filtering: with shingles sorted rarest first, the prefixes of two matching sets must overlap. Each
  shingle maps to a group, keyed by the first set that contains it, and a set is assigned to the groups of
  its prefix. Near-duplicates therefore share a few groups rather than one per shingle, and common
  boilerplate produces no candidates.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    posexplode,
    sort_array,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, LongType

from rezone.llm.arrays import (
    fingerprint_sets,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    sort_and_dedup_lists,
)
from rezone.llm.documents import (
    DOCUMENT_KEY,
    MAX_BROADCAST_BYTES,
    document_key,
    join_document_results,
)
from rezone.llm.jaccard import JaccardThreshold
from rezone.llm.linking import summarise_links
from rezone.llm.scratch import ScratchDir
from rezone.llm.signature_trees import link_sets
from rezone.llm.words import HashedWords, text_spans
from rezone.operators.groups import aggregate_for_join
from rezone.runtime import broadcast_if_small, materialize


def _shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles, with per-text offsets."""
    words = HashedWords(texts)
    word_counts = np.diff(words.by_text())
    starts = lengths_to_offsets(word_counts + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], word_counts)] = words.hashes
    rolling_hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(width):
        rolling_hashes *= np.uint64(0x9E3779B97F4A7C15)
        rolling_hashes += padded[shift : shift + starts[-1]]
    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    return sort_and_dedup_lists(
        mix64(rolling_hashes[concat_ranges(starts[:-1], shingle_counts)]),
        lengths_to_offsets(shingle_counts),
    )


def _with_shingle_sets(texts: DataFrame, width: int, hash_fraction: float) -> DataFrame:
    """Replace ``text`` with its shingle set's ``size``, ``fingerprint`` and ``tokens``.

    ``tokens`` only includes hashes in the lowest ``hash_fraction`` of the hash space.
    """
    max_hash = np.uint64(min(int(hash_fraction * 2**64), 2**64 - 1))
    schema = texts.drop("text").schema.toNullable()
    schema = (
        schema.add("size", "long")
        .add("fingerprint", "binary")
        .add("tokens", ArrayType(LongType()))
    )

    def shingle_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for sub_batch in (
            batch[span] for batch in batches for span in text_spans(batch["text"])
        ):
            hashes, offsets = _shingle_sets(sub_batch["text"], width)
            sampled_indices = np.flatnonzero(hashes <= max_hash)
            sampled_offsets = np.searchsorted(sampled_indices, offsets).astype(np.int32)
            tokens = pa.ListArray.from_arrays(
                sampled_offsets, hashes[sampled_indices].view(np.int64)
            )
            other_cols = sub_batch.drop_columns("text").columns
            yield pa.record_batch(
                [
                    *other_cols,
                    np.diff(offsets),
                    fingerprint_sets(hashes, offsets),
                    tokens,
                ],
                schema.names,
            )

    return texts.mapInArrow(shingle_partition, schema)


def _build_postings(sets: DataFrame) -> DataFrame:
    return sets.select("set_no", explode("tokens").alias("token"))


def _count_sets_per_token(postings: DataFrame) -> DataFrame:
    """For each ``token``, count the sets containing it (``holders``) and take their lowest ``set_no`` as ``group``."""
    return aggregate_for_join(
        postings, ["token"], count("*").alias("holders"), F.min("set_no").alias("group")
    )


def _filter_candidate_sets(
    shingled_docs: DataFrame, distinct_sets: DataFrame, jaccard: JaccardThreshold
) -> DataFrame:
    """Return the distinct sets that could match another set, based on the ``tokens`` of each set's first row."""
    duplicates = (
        shingled_docs.join(distinct_sets.where("copies > 1"), "fingerprint")
        .where("row_no != set_no")
        .select("row_no")
    )
    representatives = shingled_docs.join(
        broadcast_if_small(duplicates, MAX_BROADCAST_BYTES), "row_no", "left_anti"
    )
    representatives = representatives.withColumnRenamed("row_no", "set_no")
    set_no_if_unique = when(count("*") == 1, F.min("set_no")).alias("set_no")
    unique_counts = (
        _build_postings(representatives)
        .groupBy("token")
        .agg(set_no_if_unique)
        .dropna()
        .groupBy("set_no")
        .count()
    )
    max_overlap = col("size") - zeroifnull("count")
    return distinct_sets.join(unique_counts, "set_no", "left").where(
        jaccard.is_met(max_overlap, col("size"))
    )


def _prefix_groups(sets: DataFrame, jaccard: JaccardThreshold) -> DataFrame:
    """Return one row per set and ``group`` in its prefix, with the set's ``earlier_groups``."""
    shared_postings = _build_postings(sets).join(
        _count_sets_per_token(_build_postings(sets)).where("holders > 1"), "token"
    )
    runs = (
        shared_postings.groupBy("set_no", "holders", "group")
        .count()
        .join(sets.select("set_no", "size"), "set_no")
    )
    suffix_size = F.sum("count").over(
        Window.partitionBy("set_no").orderBy(desc("holders"), desc("group"))
    )
    prefix_runs = runs.withColumn(
        "in_prefix", jaccard.is_met(suffix_size, col("size"))
    ).where("in_prefix")
    return (
        prefix_runs.groupBy("set_no", "size")
        .agg(sort_array(collect_set("group")).alias("groups"))
        .select("*", posexplode("groups").alias("place", "group"))
        .selectExpr(
            "group", "set_no", "size", "slice(groups, 1, place) AS earlier_groups"
        )
    )


def _assign_components(
    docs: DataFrame, width: int, threshold: float, block_tokens: int
) -> DataFrame:
    """Return each row's key and ``jaccard_components`` columns. ``is_first`` flags component representatives."""
    jaccard = JaccardThreshold(threshold)
    texts = docs.select("doc_id", "text")
    row_key = struct(*DOCUMENT_KEY, "doc_id")
    with ScratchDir(docs.sparkSession) as scratch:
        keyed_texts = texts.select("doc_id", *document_key(texts), "text")
        shingled_docs = scratch.store_numbered(
            _with_shingle_sets(keyed_texts, width, 1.5 * (1 - threshold)), "row_no"
        )
        distinct_sets = scratch.store(
            shingled_docs.where("size > 0")
            .groupBy("fingerprint", "size")
            .agg(
                F.min("row_no").alias("set_no"),
                count("*").alias("copies"),
                F.min(row_key).alias("first"),
            )
        )

        candidates = (
            _filter_candidate_sets(shingled_docs, distinct_sets, jaccard)
            .select("set_no", "copies", "first.*")
            .drop("doc_id")
        )
        candidate_texts, _ = join_document_results(
            texts, scratch.store(candidates), "inner"
        )
        sets = scratch.store(
            _with_shingle_sets(
                candidate_texts.select("set_no", "copies", "text").dropDuplicates(
                    ["set_no"]
                ),
                width,
                1,
            )
        )
        members = scratch.store(_prefix_groups(sets, jaccard))
        links = scratch.store(link_sets(members, sets, jaccard, block_tokens, scratch))

        components = summarise_links(
            distinct_sets.withColumnRenamed("set_no", "node"), links
        )
        return materialize(
            shingled_docs.join(components.drop("size"), "fingerprint", "left").select(
                *DOCUMENT_KEY,
                "doc_id",
                col("size").alias("n_shingles"),
                coalesce("first", row_key)["doc_id"].alias("component_id"),
                zeroifnull("n_links").alias("n_links"),
                (coalesce("first", row_key) == row_key).alias("is_first"),
            )
        )


def jaccard_components(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, block_tokens: int = 2**18
) -> DataFrame:
    """Cluster the documents whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    Returns one row per input row, with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ID in the
    connected component) and ``n_links`` (the number of other rows it matches directly).

    ASCII letters are lowercased. A text shorter than ``width`` words is a single shingle, and a null or blank
    text matches nothing. Duplicate rows match each other. Rows with a null ID are matched normally, and
    ``component_id`` is null only if every ID in the component is null. ``block_tokens`` only affects performance.
    """
    return _assign_components(docs, width, threshold, block_tokens).select(
        "doc_id", "n_shingles", "component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, block_tokens: int = 2**18
) -> DataFrame:
    """Keep the row with the smallest ID in each ``jaccard_components`` cluster, with all its columns.

    Ties are broken by a hash of the text. Among rows with the same ID and text, an arbitrary one is kept.
    """
    key_counts = (
        _assign_components(docs, width, threshold, block_tokens)
        .groupBy(*DOCUMENT_KEY, "is_first")
        .count()
    )
    unique_docs, _ = join_document_results(
        docs,
        key_counts.where("NOT is_first OR count > 1").select(*DOCUMENT_KEY),
        "left_anti",
    )
    duplicate_keys = key_counts.where("is_first AND count > 1").select(*DOCUMENT_KEY)
    if duplicate_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        join_document_results(docs, duplicate_keys, "left_semi")[0].dropDuplicates(
            ["doc_id", "text"]
        )
    )
