import random
from collections import Counter

import pytest
import tiktoken

from rezone.llm.byte_bpe import decode_documents, encode_documents, read_ranks
from rezone.llm.pretokens import SPLIT_PATTERN, tokenizer_file
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    generate_edge_case_texts,
    count_rows_by,
    create_documents_df,
    generate_text,
)


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_encoding_matches_tiktoken_and_round_trips(spark, name):
    rng, path = random.Random(0), tokenizer_file(name)
    tokens = read_ranks(path)
    ranks = {token: rank for rank, token in enumerate(tokens)}
    encoding = tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    vocabulary_text = "\n".join(token.decode(errors="ignore") for token in tokens)
    concatenated_tokens = b"".join(rng.choices(tokens, k=20_000)).decode(
        errors="ignore"
    )
    unicode_text = "".join(
        f"a{chr(code_point)}'s 1"
        for code_point in [*range(0xD800), *range(0xE000, 0x20000)]
    )
    texts = [
        vocabulary_text,
        concatenated_tokens,
        unicode_text,
        generate_text(rng, 100_000),
        *generate_edge_case_texts(rng, 1000),
    ]
    rows = EDGE_CASE_DOCUMENTS + list(enumerate(texts, 1000))

    encoded = encode_documents(
        create_documents_df(spark, rows), path, with_decoded=True
    ).toArrow()
    actual = Counter(
        (row["doc_id"], tuple(row["ids"]), row["decoded"])
        for row in encoded.to_pylist()
    )
    expected = Counter(
        (doc_id, tuple(encoding.encode_ordinary(text or "")), (text or "").encode())
        for doc_id, text in rows
    )
    assert [doc_id for doc_id, *_ in (actual - expected) + (expected - actual)] == []


def test_decodes_token_ids_to_bytes(spark):
    rows = [(1, [15496, None, 995]), (2, None), (3, []), (4, [127])]
    ids_df = spark.createDataFrame(rows, "doc_id long, ids array<int>")
    decoded_df = decode_documents(ids_df, tokenizer_file("byte_bpe_50k.tiktoken"))
    assert set(count_rows_by(decoded_df, "doc_id", "decoded")) == {
        (1, b"Hello world"),
        (2, b""),
        (3, b""),
        (4, b"\xc3"),
    }


def test_rejects_vocabulary_with_missing_bytes(tmp_path):
    (tmp_path / "few.tiktoken").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="every single byte"):
        read_ranks(str(tmp_path / "few.tiktoken"))


def test_empty_table(spark):
    assert (
        encode_documents(
            create_documents_df(spark, []), tokenizer_file("byte_bpe_50k.tiktoken")
        ).count()
        == 0
    )
