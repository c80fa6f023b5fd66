"""Tests for shared directories, bounded collects and shuffle partition sizing."""

from unittest.mock import Mock

import pytest

from rezone import runtime
from rezone.session import INITIAL_PARTITIONS_KEY, configure_shuffle_partitions


def make_session(master, checkpoint_dir):
    session = Mock()
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = checkpoint_dir
    return session


def test_default_output_folders_are_unique_and_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in runtime.resolve_output_folder(
        spark, None
    )
    assert runtime.resolve_output_folder(spark, None) != runtime.resolve_output_folder(
        spark, None
    )


def test_cluster_uses_configured_checkpoint_dir():
    session = make_session("yarn", "hdfs:///shared")
    runtime.get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_never_falls_back_to_local_folder(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(make_session(master, None))


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(runtime.collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 2 rows"):
        runtime.collect_bounded(spark.range(3), 2, "rows")


@pytest.mark.parametrize(
    "chosen, input_bytes, partitions",
    [(None, 2**20, None), (None, 2**40, "32768"), ("50", 2**40, "50")],
)
def test_shuffle_partitions_scale_with_input_unless_configured(
    spark, chosen, input_bytes, partitions
):
    session = spark.newSession()
    if chosen:
        session.conf.set(INITIAL_PARTITIONS_KEY, chosen)
    configure_shuffle_partitions(session, input_bytes)
    assert session.conf.get(INITIAL_PARTITIONS_KEY, None) == partitions
