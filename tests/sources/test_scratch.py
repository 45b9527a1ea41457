from unittest.mock import Mock

import pytest

from lendrank.errors import SettingsError, SizeLimitError
from lendrank.sources.scratch import (
    materialize,
    new_scratch_path,
    get_checkpoint_dir,
    repartition_by_row_count,
)
from lendrank.sources.small import collect_bounded


def make_mock_session(master, checkpoint_dir=None):
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_scratch_path(spark, "test").startswith(checkpoint_dir)
    assert (
        "ReliableCheckpointRDD"
        in materialize(spark.range(3)).rdd.toDebugString().decode()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_checkpoint_dir(master):
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_mock_session(master))


def test_cluster_uses_configured_checkpoint_dir():
    session = make_mock_session("yarn", "hdfs:///scratch")
    assert get_checkpoint_dir(session) == "hdfs:///scratch"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///scratch")


def test_collect_over_row_limit_raises_instead_of_truncating(spark):
    assert collect_bounded(spark.range(5), 5, "rows").num_rows == 5
    with pytest.raises(SizeLimitError, match="more than 4 rows"):
        collect_bounded(spark.range(5), 4, "rows")


def test_repartitions_by_row_count(spark):
    df = spark.range(100, numPartitions=1)
    assert [
        repartition_by_row_count(df, rows_per_task).rdd.getNumPartitions()
        for rows_per_task in (25, 1000)
    ] == [4, 1]
