"""Test that intermediate results are written to storage that survives executor loss, and other runtime helpers."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import current_timestamp

from blocklag import runtime
from tests.support.compare import collect_sorted_tuples


def test_materialize_writes_to_checkpoint_dir_and_avoids_recomputation(spark):
    df = runtime.materialize(
        spark.range(3).select(current_timestamp().alias("now")), "times"
    )
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(checkpoint_dir in path for path in df.inputFiles())
    assert collect_sorted_tuples(df.select("*")) == collect_sorted_tuples(
        df.select("*")
    )


def test_local_session_without_checkpoint_dir_is_not_modified():
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    assert "blocklag-" in runtime.new_scratch_path(
        SimpleNamespace(conf={}, sparkContext=context), "anything"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_without_checkpoint_dir_raises(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.new_scratch_path(
            SimpleNamespace(conf={}, sparkContext=context), "anything"
        )


def test_session_settings_preserves_user_config_and_restores_defaults(spark):
    user_set_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.parquet.outputTimestampType"
    default = spark.conf.get(unset_key)
    with runtime.session_settings(
        spark, {user_set_key: "3", unset_key: "TIMESTAMP_MILLIS"}
    ):
        assert (spark.conf.get(user_set_key), spark.conf.get(unset_key)) == (
            "8",
            "TIMESTAMP_MILLIS",
        )
    assert spark.conf.get(unset_key) == default


def test_cached_unpersists_on_exception(spark):
    with pytest.raises(OSError), runtime.cached(spark.range(3)) as df:
        assert df.storageLevel.useDisk
        raise OSError
    assert not df.storageLevel.useDisk
