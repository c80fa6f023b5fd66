import itertools
import os

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from rezone.llm.arrays import (
    lengths_to_offsets,
    pack_lists,
    sort_and_dedup_lists,
    unpack_lists,
    rebatch_by_group,
)
from rezone.llm.scratch import ScratchDir
from rezone.llm.splitting import with_exclusive_prefix_sum
from rezone.llm.words import HashedWords
from tests.llm.support import lower_case, split_words

LONG_WORDS = st.builds(
    lambda length, suffix: "w" * length + suffix,
    st.integers(0, 40),
    st.sampled_from("aAb\0é"),
)
TEXTS = st.lists(LONG_WORDS | st.sampled_from(" \n\t "), max_size=12).map("".join)


@given(st.lists(st.none() | TEXTS, min_size=1, max_size=6))
def test_hashes_match_iff_words_match(texts):
    words = HashedWords(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [split_words(lower_case(text)) for text in texts]
    assert np.diff(words.by_text()).tolist() == list(map(len, expected))
    flat_words = list(itertools.chain(*expected))
    hashes = words.hashes.tolist()
    assert len(set(flat_words)) == len(set(hashes)) == len(set(zip(flat_words, hashes)))
    lines = [line for text in texts for line in (text or "").split("\n")]
    assert np.diff(words.by_line()[0]).tolist() == [
        len(split_words(line)) for line in lines
    ]


@given(st.lists(st.lists(st.integers(0, 4), max_size=6), max_size=6))
def test_sorted_deduplicated_lists_round_trip_through_packing(lists):
    values = np.array(list(itertools.chain(*lists)), np.int64)
    values, offsets = unpack_lists(
        pack_lists(
            *sort_and_dedup_lists(values, lengths_to_offsets(list(map(len, lists))))
        ),
        np.int64,
    )
    assert [
        values[start:end].tolist() for start, end in itertools.pairwise(offsets)
    ] == [sorted(set(items)) for items in lists]


@given(st.lists(st.integers(0, 5)), st.integers(1, 4))
def test_no_group_spans_two_batches(keys, batch_size):
    batches = [
        pa.record_batch({"key": list(batch_keys)})
        for batch_keys in itertools.batched(sorted(keys), batch_size)
    ]
    rebatched = [batch["key"].to_pylist() for batch in rebatch_by_group(batches, "key")]
    assert list(itertools.chain(*rebatched)) == sorted(keys)
    assert sum(len(set(batch_keys)) for batch_keys in rebatched) == len(set(keys))


def test_prefix_sum_carries_across_range_partitions(spark, many_partitions):
    df = spark.range(300).withColumn("group", (col("id") < 250).cast("int"))
    prefix_sums = with_exclusive_prefix_sum(
        df, ["group"], ["id"], col("id"), "before"
    ).collect()
    assert (
        all(
            row.before == sum(range(0 if row.group else 250, row.id))
            for row in prefix_sums
        )
        and len(prefix_sums) == 300
    )


def test_scratch_dir_is_deleted_on_exit(spark):
    with ScratchDir(spark) as scratch:
        (path,) = {
            os.path.dirname(file.removeprefix("file://"))
            for file in scratch.store(spark.range(3)).inputFiles()
        }
        assert os.path.isdir(path)
    assert not os.path.exists(os.path.dirname(path))
