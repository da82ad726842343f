"""Test Spark session usage: checkpoint directory, config isolation and concurrent jobs."""

from __future__ import annotations

from unittest.mock import Mock

import pytest

from hailhouse import Lake
from hailhouse.frames import run_concurrently
from hailhouse.settings import create_isolated_session
from hailhouse.sources.scratch import materialize, get_checkpoint_dir
from tests.builders import local


def test_scratch_data_uses_session_checkpoint_dir(spark, tmp_path, set_option):
    get_checkpoint_dir(spark)
    set_option("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    set_option("spark.checkpoint.dir", str(tmp_path))
    paths = [Lake.scratch(spark).root, *materialize(spark.range(1)).inputFiles()]
    assert all(local(path).is_relative_to(tmp_path) for path in paths)


def test_cluster_never_falls_back_to_local_checkpoint_dir():
    session = Mock(**{"conf.get.return_value": None})
    session.sparkContext = Mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)


def test_failed_job_does_not_cancel_concurrent_jobs(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda divisor: results.append(12 // divisor), range(4))
    assert sorted(results) == [4, 6, 12]


def test_isolated_session_inherits_config_without_modifying_parent(spark, set_option):
    set_option("spark.sql.ansi.enabled", "false")
    original_conf = spark.conf.getAll
    session = create_isolated_session(spark, {"spark.sql.shuffle.partitions": 3})
    assert session.conf.getAll == original_conf | {"spark.sql.shuffle.partitions": "3"}
    assert spark.conf.getAll == original_conf
