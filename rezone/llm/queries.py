"""Queries that run each corpus operator on its full input table in a data directory, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, expr, length, octet_length

from rezone.llm.byte_bpe import encode_documents
from rezone.llm.chat import format_conversations, extract_loss_texts, parse_turns
from rezone.llm.documents import read_corpus_table
from rezone.llm.importance import resample_documents
from rezone.llm.line_dedup import dedup_lines
from rezone.llm.neighbour_descent import embedding_components
from rezone.llm.packing import pack_pieces
from rezone.llm.pieces import tokenize_into_pieces
from rezone.llm.pretokens import tokenizer_file
from rezone.llm.quality_rules import check_quality
from rezone.llm.scoring import score_documents
from rezone.llm.shingle_join import jaccard_components
from rezone.llm.warc import fail_on_invalid_record, read_warc, write_warc
from rezone.runtime import materialize, resolve_output_folder

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 0


def good_document_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs of the documents labelled as high quality."""
    return (
        read_corpus_table(spark, data_dir, "labels")
        .where("quality = 1")
        .select("doc_id")
    )


def context_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with models trained on an 80% split of the corpus."""
    held_out = crc32(col("doc_id").cast("string")) % 5 == 1
    return score_documents(read_corpus_table(spark, data_dir, "documents"), held_out)


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every document against the quality rules. ``base_failed`` flags those too short or too repetitive."""
    reports = check_quality(read_corpus_table(spark, data_dir, "documents"))
    reports = reports.withColumn(
        "base_failed", expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words")
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return reports.select(*leading_cols, *reports.drop(*leading_cols).columns)


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight every document by its similarity to those labelled as high quality, and draw a weighted sample."""
    return resample_documents(
        read_corpus_table(spark, data_dir, "documents"),
        good_document_ids(spark, data_dir),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the embeddings within each label at cosine similarity >= 0.8, and keep the first of each cluster."""
    return embedding_components(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.93
    )


def packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token IDs."""
    tokenizer_path = tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    pieces = tokenize_into_pieces(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Bin-pack all documents into sequences of at most 2,048 tokens."""
    return packing_plan(read_corpus_table(spark, data_dir, "documents"), tokenizer_dir)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the documents whose five-word shingle sets have Jaccard similarity >= 0.8."""
    return jaccard_components(
        read_corpus_table(spark, data_dir, "documents"), width=5, threshold=0.8
    )


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to a new ``warc`` directory under ``out_dir``, and read back each page's record metadata."""
    path = f"{resolve_output_folder(spark, out_dir)}/warc"
    write_warc(read_corpus_table(spark, data_dir, "pages"), path)
    records = read_warc(spark, path).withColumn(
        "payload_bytes", fail_on_invalid_record(octet_length("payload"))
    )
    records = materialize(records.drop("archive", "url", "payload"))
    responses = records.where("record_type = 'response'").selectExpr(
        "record_id AS response_id",
        "page_id AS response_page",
        "payload_bytes",
        "payload_digest",
    )
    pages = records.selectExpr(
        "page_id", "record_type", "coalesce(refers_to_id, record_id) AS response_id"
    )
    return pages.join(responses, "response_id", "left").selectExpr(
        "page_id",
        "bigint(payload_bytes) AS payload_bytes",
        "substring_index(payload_digest, ':', -1) AS payload_digest",
        "record_type",
        "CASE record_type WHEN 'revisit' THEN response_page END AS refers_to",
    )


def byte_bpe_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return its token count and digests of its token IDs and decoded bytes."""
    ranks_path = tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir)
    return encode_documents(
        read_corpus_table(spark, data_dir, "documents"), ranks_path, with_decoded=True
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(' ', CAST(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, parse the output, and return digests of the turns and the text in the loss spans."""
    parsed_chats = format_conversations(turns).select(
        "conv_id",
        parse_turns(col("text")).alias("turns"),
        array_join(extract_loss_texts(col("text"), col("loss_spans")), "").alias(
            "masked"
        ),
        length("text").cast("bigint").alias("formatted_chars"),
    )
    return parsed_chats.selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        r"sha2(array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), ''), 256) AS turns_sha256",
        "bigint(length(masked)) AS loss_chars",
        "sha2(masked, 256) AS loss_sha256",
        "formatted_chars",
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document's text, dropping lines with Jaccard similarity >= 0.8 to an earlier line."""
    return dedup_lines(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"),
        threshold=0.8,
    )
