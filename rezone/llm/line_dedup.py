"""Remove lines whose word set is similar to that of an earlier line, using an exact set-similarity join.

1. Compute corpus word frequencies to sort each line's words rarest first.
2. Deduplicate identical sets by fingerprint, keeping the first occurrence.
3. Range-sort the postings of all prefixes and apply the length, positional and bitmap filters.
4. Fetch the text of the remaining candidates and verify their Jaccard similarity within each group.
5. Remove the lines that have an earlier match from their documents.

One earlier match is enough to remove a line, so line pairs are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    col,
    collect_set,
    count,
    expr,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from rezone.llm.arrays import (
    columns_to_numpy,
    fingerprint_sets,
    coalesce_batches,
    list_parent_indices,
    concat_ranges,
    run_offsets,
)
from rezone.llm.documents import (
    DOCUMENT_KEY,
    get_column,
    document_key,
    join_document_results,
)
from rezone.llm.expressions import let
from rezone.llm.jaccard import JaccardThreshold
from rezone.llm.line_sets import (
    BITMAP_WORDS,
    LineSets,
    Postings,
    has_earlier_match,
    find_candidate_groups,
)
from rezone.llm.scratch import ScratchDir
from rezone.llm.slot_counts import count_slots
from rezone.llm.splitting import map_groups, with_stripes
from rezone.llm.words import HashedWords, text_spans

# These columns identify a line and define the line order.
_LINE_KEY = (*DOCUMENT_KEY, "line_no")
_BITMAP_COLUMNS = tuple(f"bitmap_{word}" for word in range(BITMAP_WORDS))

_POSTING_BATCH_BYTES = 2**24


def _quantize_word_frequencies(texts: DataFrame, slot_bits: int) -> Broadcast:
    """Broadcast the word frequency of each hash slot, quantized to a log scale capped at 63."""

    def extract_slots(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for span in text_spans(batch["text"]):
            yield (
                HashedWords(batch["text"][span]).hashes & np.uint64(2**slot_bits - 1)
            ).view(np.int64)

    counts = count_slots(texts.select("text"), extract_slots, 2**slot_bits).astype(
        np.float32
    )
    return texts.sparkSession.sparkContext.broadcast(
        np.minimum(2 * np.log2(counts + 1), 63).astype(np.uint8)
    )


def _compute_line_signatures(
    texts: DataFrame, frequencies_bc: Broadcast, jaccard: JaccardThreshold
) -> DataFrame:
    """Return the line key and the word set's ``fingerprint``, ``size``, ``prefix`` and bitmap for lines with words."""

    def compute_signatures(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for sub_batch in (
            batch[span] for batch in batches for span in text_spans(batch["text"])
        ):
            words = HashedWords(sub_batch["text"])
            word_offsets, line_offsets = words.by_line()
            sets = LineSets.of(words.hashes, word_offsets, frequencies_bc.value)
            prefixes, prefix_offsets = sets.prefixes(jaccard)
            columns = {
                **{
                    name: sub_batch[name].take(list_parent_indices(line_offsets))
                    for name in DOCUMENT_KEY
                },
                "line_no": concat_ranges(0, np.diff(line_offsets)).astype(np.int32),
                "fingerprint": fingerprint_sets(*sets),
                "size": np.diff(sets.offsets),
                "prefix": pa.ListArray.from_arrays(
                    prefix_offsets.astype(np.int32), prefixes
                ),
                **dict(zip(_BITMAP_COLUMNS, sets.bitmaps().view(np.int64))),
            }
            yield pa.record_batch(columns).filter(columns["size"] > 0)

    fields = "doc_order bigint, text_hash bigint, line_no int, fingerprint binary, size bigint, prefix array<int>"
    return texts.mapInArrow(
        compute_signatures,
        ", ".join([fields, *(f"{name} bigint" for name in _BITMAP_COLUMNS)]),
    )


def _group_candidates(
    distinct_lines: DataFrame, jaccard: JaccardThreshold
) -> DataFrame:
    """Return (``group``, ``line``) rows such that any two matching lines share a group."""

    def filter_postings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches, _POSTING_BATCH_BYTES):
            keys, positions, lines, *bitmaps = columns_to_numpy(
                batch, "key", "position", "line", *_BITMAP_COLUMNS
            )
            tokens, sizes = np.divmod(keys, 2**32)
            postings = Postings(
                sizes,
                jaccard.largest_partners(sizes, positions),
                np.stack(bitmaps).view(np.uint64),
            )
            yield pa.record_batch(
                list(find_candidate_groups(tokens, lines, postings, jaccard)),
                ["group", "line"],
            )

    exploded = distinct_lines.select(
        "line",
        "size",
        *_BITMAP_COLUMNS,
        posexplode("prefix").alias("position", "token"),
    )
    postings = exploded.selectExpr(
        "shiftleft(bigint(token), 32) + size AS key",
        "position",
        "line",
        *_BITMAP_COLUMNS,
    )
    sorted_postings = postings.repartitionByRange("key", "line").sortWithinPartitions(
        "key"
    )
    return sorted_postings.mapInArrow(
        filter_postings, "group bigint, line bigint"
    ).distinct()


def _verify_candidates(
    tiles: DataFrame, frequencies_bc: Broadcast, jaccard: JaccardThreshold
) -> DataFrame:
    """Return the line keys of the probes that match an earlier line in their tile."""
    keys = ["group", "stripe", "probe_stripe"]

    def verify_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words = HashedWords(batch["text"])
        sets = LineSets.of(words.hashes, words.by_text(), frequencies_bc.value)
        *tile_keys, is_probe = columns_to_numpy(batch, *keys, "is_probe")
        matched = has_earlier_match(
            sets, list_parent_indices(run_offsets(*tile_keys)), is_probe, jaccard
        )
        yield batch.select(_LINE_KEY).filter(matched)

    projected = tiles.select(*keys, *_LINE_KEY, "is_probe", "text")
    return map_groups(
        projected,
        keys,
        verify_batch,
        "doc_order bigint, text_hash bigint, line_no int",
        _LINE_KEY,
    ).distinct()


def _build_cross_stripe_tiles(
    members: DataFrame, matched: DataFrame, tile_tokens: int
) -> DataFrame:
    """Build tiles that compare lines unmatched in their own stripe against all other stripes of their group."""
    multi_stripe = members.where("stripes > 1")
    unmatched = multi_stripe.join(
        matched, list(_LINE_KEY), "left_anti"
    ).withColumnsRenamed({"stripe": "own", "stripes": "hosts"})
    probes = with_stripes(unmatched, "group", "line", col("size"), tile_tokens)
    probes = probes.withColumnRenamed("stripe", "probe_stripe")
    probe_side = probes.withColumn(
        "stripe", expr("explode(sequence(0, hosts - 1))")
    ).where("stripe != own")
    build_side = multi_stripe.join(
        probes.select("group", "probe_stripe").distinct(), "group"
    ).withColumn("is_probe", lit(False))
    return build_side.unionByName(
        probe_side.withColumn("is_probe", lit(True)), allowMissingColumns=True
    )


def _find_duplicate_lines(
    docs: DataFrame,
    jaccard: JaccardThreshold,
    slot_bits: int,
    tile_tokens: int,
    scratch: ScratchDir,
) -> DataFrame:
    """Return the keys of all lines that match an earlier line."""
    texts = docs.select(*document_key(docs), "text")
    frequencies_bc = _quantize_word_frequencies(texts, slot_bits)
    lines = scratch.store(_compute_line_signatures(texts, frequencies_bc, jaccard))
    first_occurrence = F.min(
        struct(*_LINE_KEY, "size", "prefix", *_BITMAP_COLUMNS)
    ).alias("first")
    distinct_lines = lines.groupBy("fingerprint").agg(
        first_occurrence, count("*").alias("copies")
    )
    distinct_lines = scratch.store_numbered(
        distinct_lines.select("fingerprint", "copies", "first.*"), "line"
    )
    originals = distinct_lines.where("copies > 1").select(
        "fingerprint", struct(*_LINE_KEY).alias("original")
    )
    exact_duplicates = (
        lines.join(originals, "fingerprint")
        .where(struct(*_LINE_KEY) != col("original"))
        .select(*_LINE_KEY)
    )

    candidates = scratch.store(
        _group_candidates(distinct_lines, jaccard).join(
            distinct_lines.select("line", "size", *_LINE_KEY), "line"
        )
    )
    candidate_docs, _ = join_document_results(
        docs, candidates.select(*DOCUMENT_KEY).distinct(), "left_semi"
    )
    line_texts = candidate_docs.select(
        *document_key(docs), posexplode(split("text", "\n")).alias("line_no", "text")
    )
    striped = with_stripes(candidates, "group", "line", col("size"), tile_tokens)
    members = scratch.store(
        striped.join(line_texts.dropDuplicates(list(_LINE_KEY)), list(_LINE_KEY))
    )

    same_stripe_tiles = members.withColumns(
        {"probe_stripe": col("stripe"), "is_probe": lit(True)}
    )
    matched = scratch.store(
        _verify_candidates(same_stripe_tiles, frequencies_bc, jaccard)
    )
    return exact_duplicates.union(matched).union(
        _verify_candidates(
            _build_cross_stripe_tiles(members, matched, tile_tokens),
            frequencies_bc,
            jaccard,
        )
    )


def dedup_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    slot_bits: int = 22,
    tile_tokens: int = 2**18,
) -> DataFrame:
    """Remove lines from ``text`` whose Jaccard similarity to any earlier line is at least ``threshold``.

    Lines are split on line feeds and compared as word sets, with A-Z lowercased. They are ordered by ``doc_id``
    (nulls last), then by position in the text. The earlier line may itself be removed. Lines without words and
    null texts are preserved. Rows with the same id are ordered by text hash; rows with the same id and text
    are treated as one document and all get the same result.

    All rows and columns are returned, with ``n_removed_lines`` added or replaced. Words are counted in
    ``2 ** slot_bits`` slots, and a task compares about ``tile_tokens`` tokens at once. Both only affect speed.
    """
    with ScratchDir(docs.sparkSession) as scratch:
        duplicates = _find_duplicate_lines(
            docs.select("doc_id", "text"),
            JaccardThreshold(threshold),
            slot_bits,
            tile_tokens,
            scratch,
        )
        duplicates_by_doc = duplicates.groupBy(*DOCUMENT_KEY).agg(
            collect_set("line_no").alias("cut")
        )
        joined, results = join_document_results(docs, duplicates_by_doc, "left")

    def remove_duplicate_lines(lines: Column) -> Column:
        retained_indices = array_except(
            sequence(lit(0), size(lines) - 1), results["cut"]
        )
        return array_join(
            transform(retained_indices, lambda line_no: lines[line_no]), "\n"
        )

    text = when(results["cut"].isNull(), docs["text"]).otherwise(
        let(split(docs["text"], "\n"), remove_duplicate_lines)
    )
    columns = {name: get_column(docs, name) for name in docs.columns}
    columns |= {
        "text": text,
        "n_removed_lines": zeroifnull(array_size(results["cut"])).cast("bigint"),
    }
    return joined.select(*(column.alias(name) for name, column in columns.items()))
