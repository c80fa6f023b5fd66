"""Corpus table schemas and the document key that operators use to identify and join rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from rezone.runtime import broadcast_if_small, repartition_if_small
from rezone.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# Non-null composite key. Rows share a key only if they have the same id and text.
DOCUMENT_KEY = ("doc_order", "text_hash")

# Results up to this size are broadcast. Larger results use a shuffle join with the documents.
MAX_BROADCAST_BYTES = 32 * 2**20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in ``SCHEMAS`` from ``data_dir``. Columns outside the schema are ignored."""
    return repartition_if_small(
        spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    )


def document_key(docs: DataFrame) -> list[Column]:
    """Build the ``DOCUMENT_KEY`` columns, which sort by id (nulls last) and break ties by text hash."""
    doc_order = coalesce(docs["doc_id"].cast("bigint"), lit(2**63 - 1))
    return [doc_order.alias("doc_order"), xxhash64(docs["text"]).alias("text_hash")]


def join_document_results(
    docs: DataFrame, results: DataFrame, how: str
) -> tuple[DataFrame, DataFrame]:
    """Join documents to results on ``DOCUMENT_KEY``, broadcasting small results to avoid shuffling the text.

    Returns the joined DataFrame and its right side, which can disambiguate column names shared with ``docs``.
    """
    results = broadcast_if_small(results, MAX_BROADCAST_BYTES).select(
        [col(c).alias(c) for c in results.columns]
    )
    join_condition = [
        key_col == results[name]
        for key_col, name in zip(document_key(docs), DOCUMENT_KEY)
    ]
    return docs.join(results, join_condition, how), results


def get_column(df: DataFrame, name: str) -> Column:
    """Return the column of ``df`` with this exact name, which may contain dots or backticks."""
    return df["`" + name.replace("`", "``") + "`"]
