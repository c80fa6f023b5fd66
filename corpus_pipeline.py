"""Corpus pipeline that filters, deduplicates and packs raw documents into training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct

from rezone.llm.documents import read_corpus_table
from rezone.llm.importance import keep_resampled
from rezone.llm.line_dedup import dedup_lines
from rezone.llm.quality_rules import filter_by_quality
from rezone.llm.queries import good_document_ids, packing_plan
from rezone.llm.shingle_join import drop_near_duplicates
from rezone.runtime import resolve_output_folder


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty documents."""
    return filter_by_quality(docs)


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Apply importance resampling, targeting the documents labelled as good. Keep all documents if none are."""
    return keep_resampled(docs, good_document_ids(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, recompute ``n_chars`` and drop documents that deduplication leaves blank."""
    metadata = struct("*").withField("text", lit("")).alias("row")
    deduped = dedup_lines(docs.select("doc_id", "text", metadata))
    filtered = deduped.where(
        (col("n_removed_lines") == 0) | col("text").rlike(r"[^\x20\x09-\x0D]")
    )
    row = (
        col("row")
        .withField("text", col("text"))
        .withField("n_chars", length("text").cast("bigint"))
    )
    return filtered.select(row.alias("row")).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate group and deduplicate identical rows."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's chunks into sequences of at most 2,048 tokens. Null text is treated as empty."""
    return packing_plan(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages in order. Each writes a new Parquet directory under ``out_dir`` for the next to read."""
    output_root = resolve_output_folder(spark, out_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{output_root}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output_root}/{name}")
    return docs
