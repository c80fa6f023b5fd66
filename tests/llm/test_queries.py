"""Validate queries on the generated tables against reference SQL and the tokenizer libraries."""

import base64
import hashlib
import math
import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from rezone.llm import definitions, queries
from rezone.llm.pretokens import tokenizer_file
from tests.support import assert_same_table, rows


@pytest.fixture(scope="module")
def data_dir(small_dir, tmp_path_factory):
    """Copy the generated documents and pages to a temporary directory, injecting null and duplicate texts."""
    output_dir = tmp_path_factory.mktemp("corpus")
    for table, id_col, text_col in (
        ("documents", "doc_id", "text"),
        ("pages", "page_id", "html"),
    ):
        text_expr = f"CASE {id_col} % 10 WHEN 3 THEN NULL WHEN 4 THEN 'déjà vu' ELSE {text_col} END AS {text_col}"
        relation = duckdb.sql(
            f"SELECT * REPLACE ({text_expr}) FROM '{small_dir}/{table}.parquet'"
        )
        relation.write_parquet(f"{output_dir}/{table}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def encoded(data_dir):
    """Map each document ID to its text and reference token IDs."""
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    texts = {
        row["doc_id"]: row["text"] or ""
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    }
    return {
        doc_id: (text, tokenizer.encode(text, add_special_tokens=False).ids)
        for doc_id, text in texts.items()
    }


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.context_tree_scores, definitions.WORD_FREQUENCY_SCORES_SQL),
        (queries.quality_rule_verdicts, definitions.QUALITY_COUNTS_SQL),
        (queries.archived_pages, definitions.PAGE_RECORDS_SQL),
    ],
    ids=["scores", "rules", "archives"],
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        connection.create_function(
            "base32", lambda data: base64.b32encode(data).decode(), ["BLOB"], "VARCHAR"
        )
        for table in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        expected = pa.table(connection.sql(sql))
    assert_same_table(
        query(spark, data_dir).toArrow().select(range(expected.num_columns)), expected
    )


def test_digests_match_sha256_of_token_ids_and_text(spark, data_dir, encoded):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = [
        (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(text))
        for doc_id, (text, ids) in encoded.items()
    ]
    assert rows(queries.byte_bpe_digests(spark, data_dir)) == sorted(expected)


def test_packing_preserves_tokens_with_near_optimal_sequence_count(
    spark, data_dir, encoded
):
    chunks = queries.packed_documents(spark, data_dir).collect()
    tokens = {
        doc_id: np.array([*ids, 0], "<u4") for doc_id, (_, ids) in encoded.items()
    }
    assert all(
        chunk.ids_crc32
        == zlib.crc32(tokens[chunk.doc_id][chunk.start : chunk.start + chunk.length])
        for chunk in chunks
    )
    assert (total_tokens := sum(chunk.length for chunk in chunks)) == sum(
        map(len, tokens.values())
    )
    assert (
        len({chunk.sequence_id for chunk in chunks})
        <= math.ceil(total_tokens / queries.SEQUENCE_TOKENS) + 1
    )


def test_both_quality_filters_agree_with_labels(spark, medium_dir):
    labels_df = spark.read.parquet(f"{medium_dir}/labels.parquet")
    for query in (queries.quality_rule_verdicts, queries.importance_sample):
        predictions_df = (
            query(spark, medium_dir).where("n_words >= 20").join(labels_df, "doc_id")
        )
        assert (
            predictions_df.selectExpr("avg(int(kept = (quality = 1)))").first()[0]
            >= 0.99
        )
