"""Tests for the shared working directory, session config restoration and concurrent actions."""

from __future__ import annotations

from unittest.mock import Mock

import pytest

from trailhouse.session import run_concurrently, session_settings, get_shared_dir


def session_with_master(master, checkpoint_dir=None):
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_shared_dir_uses_configured_checkpoint_dir():
    spark = session_with_master("yarn", "hdfs:///shared/")
    assert get_shared_dir(spark) == "hdfs:///shared"
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_dir_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(session_with_master(master))


def test_session_settings_restores_original_config(spark):
    original_conf = spark.conf.getAll
    with session_settings(
        spark,
        {"spark.sql.shuffle.partitions": "3", "spark.sql.variable.substitute": "false"},
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.getAll == original_conf


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
