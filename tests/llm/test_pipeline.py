import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from rezone.llm.documents import SCHEMAS
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    count_rows_by,
    create_documents_df,
    generate_text,
)


def write_corpus(spark, data_dir, rows, high_quality_ids):
    docs = [
        (doc_id, text, None, "web", None if text is None else len(text))
        for doc_id, text in rows
    ]
    spark.createDataFrame(docs, SCHEMAS["documents"]).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels = {
        "doc_id": pa.array(high_quality_ids, pa.int64()),
        "quality": pa.array([1] * len(high_quality_ids), pa.int32()),
    }
    pq.write_table(pa.table(labels), data_dir / "labels.parquet")


def test_each_stage_drops_expected_documents(spark, tmp_path):
    rng = random.Random(0)
    clean_docs = [(n, generate_text(rng, 300)) for n in range(60)]
    # Synthetic low-quality text: the rules catch all caps, but only the classifier catches excess punctuation.
    uppercase_docs = [(100, generate_text(rng, 200).upper())]
    punctuated_docs = [
        (
            200 + n,
            " ".join(w + "!!" * (len(w) > 3) for w in generate_text(rng, 200).split()),
        )
        for n in range(5)
    ]
    unique_text = generate_text(rng, 100)
    exact_duplicate = (300, clean_docs[0][1])
    partial_duplicate = (301, f"{clean_docs[1][1]}\n{unique_text}")
    rewrapped_duplicate = (302, clean_docs[2][1].replace("\n", " "))
    rows = [
        *clean_docs,
        clean_docs[3],
        *uppercase_docs,
        *punctuated_docs,
        exact_duplicate,
        partial_duplicate,
        rewrapped_duplicate,
        *EDGE_CASE_DOCUMENTS,
    ]
    write_corpus(spark, tmp_path, rows, [*range(0, 60, 2), 0, None])

    packed_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    remaining_ids = Counter(doc_id for doc_id, _ in rows)
    dropped_ids_by_stage = [
        [100, *(doc_id for doc_id, _ in EDGE_CASE_DOCUMENTS)],
        range(200, 205),
        [300],
        [302, 3],
    ]
    for (stage_name, _), dropped_ids in zip(
        corpus_pipeline.STAGES, dropped_ids_by_stage
    ):
        table = pq.read_table(tmp_path / "out" / stage_name)
        assert table.column_names == ["doc_id", "text", "lang", "source", "n_chars"]
        assert Counter(table["doc_id"].to_pylist()) == (
            remaining_ids := remaining_ids - Counter(dropped_ids)
        )
    output_docs = {
        (row["doc_id"], row["text"], row["n_chars"]) for row in table.to_pylist()
    }
    assert output_docs == {
        (doc_id, text, len(text)) for doc_id, text in [*clean_docs, (301, unique_text)]
    }
    assert count_rows_by(packed_df.where("piece = 0"), "doc_id") == Counter(
        (doc_id,) for doc_id in remaining_ids
    )


def test_line_dedup_stage_preserves_edge_case_rows_and_extra_columns(spark):
    docs_df = create_documents_df(spark, EDGE_CASE_DOCUMENTS).selectExpr(
        "*", "0L AS n_chars", "'own' AS n_removed_lines", "1 AS row"
    )
    result_df = corpus_pipeline.remove_repeated_lines(spark, docs_df, "")
    assert result_df.columns == docs_df.columns
    expected = Counter(
        (doc_id, text, "own") for doc_id, text in EDGE_CASE_DOCUMENTS if doc_id != 904
    )
    assert count_rows_by(result_df, "doc_id", "text", "n_removed_lines") == expected


def test_empty_tables(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
