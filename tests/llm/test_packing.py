import bisect
import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from rezone.llm.packing import assemble_sequences, pack_pieces
from rezone.llm.pieces import tokenize_into_pieces
from rezone.llm.pretokens import tokenizer_file
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    generate_edge_case_texts,
    count_rows_by,
    create_documents_df,
    create_df,
    generate_text,
)


def create_chunks_df(spark, lengths):
    return create_df(
        spark,
        [(length, -1) for length in lengths],
        length=pa.int64(),
        offset=pa.int64(),
    )


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def validate_and_count_sequences(packed_df, lengths, capacity):
    rows = sorted(packed_df.select("sequence_id", "offset", "length").collect())
    assert Counter(row.length for row in rows) == Counter(lengths)
    for _, chunks in itertools.groupby(rows, lambda row: row.sequence_id):
        _, offsets, sizes = zip(*chunks)
        assert (
            offsets == (0, *itertools.accumulate(sizes[:-1])) and sum(sizes) <= capacity
        )
    return len({row.sequence_id for row in rows})


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunk_token_ids_match_reference_tokenizer(spark, name):
    rng = random.Random(0)
    rows = EDGE_CASE_DOCUMENTS + list(
        enumerate(
            [
                generate_text(rng, 3000),
                " a" * 63,
                " a" * 64,
                *generate_edge_case_texts(rng, 400),
            ]
        )
    )
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    tokenizer.encode_special_tokens = True
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        bounds = [0, *range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)]
        spans = enumerate(itertools.pairwise(bounds))
        expected.update(
            (doc_id, index, start, end - start, ids[start:end].tobytes())
            for index, (start, end) in spans
        )
    result_df = tokenize_into_pieces(
        create_documents_df(spark, rows), tokenizer_file(name), capacity=64, end_id=0
    )
    assert (
        count_rows_by(result_df, "doc_id", "piece", "start", "length", "ids")
        == expected
    )


def test_packing_efficiency_is_close_to_best_fit_decreasing(spark, many_partitions):
    rng = random.Random(1)
    lengths = [1] * 1500 + [
        min(int(rng.lognormvariate(6.2, 1)) + 1, 2048) for _ in range(3000)
    ]
    num_sequences = validate_and_count_sequences(
        pack_pieces(create_chunks_df(spark, lengths), 2048), lengths, 2048
    )
    assert num_sequences <= 1.005 * best_fit_decreasing(lengths, 2048)


@pytest.mark.parametrize(
    ("lengths", "sequences"),
    [
        ([7, 6, 4, 3], 2),
        ([5] * 7, 4),
        ([10, 10], 2),
        ([1] * 95, 10),
        ([4] * 9, 5),
        ([], 0),
    ],
)
def test_handles_ties_and_exact_fits(spark, lengths, sequences):
    assert (
        validate_and_count_sequences(
            pack_pieces(create_chunks_df(spark, lengths), 10), lengths, 10
        )
        == sequences
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_lengths(spark, length):
    with pytest.raises(ValueError, match="length"):
        pack_pieces(create_chunks_df(spark, [3, length]), 10)


def test_assembles_chunks_in_offset_order(spark):
    rows = [(0, 1, 8, b"bbbb"), (0, 0, None, b"aaaa"), (1, 0, 8, b"cccc")]
    packed_df = spark.createDataFrame(
        rows, "sequence_id long, offset long, doc_id long, ids binary"
    )
    assert sorted(assemble_sequences(packed_df).collect()) == [
        (0, b"aaaabbbb", [None, 8], [0, 1]),
        (1, b"cccc", [8], [0]),
    ]
