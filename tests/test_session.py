from unittest.mock import MagicMock

import pytest
from pyspark.sql import DataFrameReader

from cartwake import scratch
from cartwake.session import (
    build_session,
    rebind_to_session,
    overriding,
    run_concurrently,
    clone_session,
)
from cartwake.sources import files
from tests.support.rows import values

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def test_defaults_do_not_override_explicit_config(spark):
    time_zone = spark.conf.get("spark.sql.session.timeZone")
    assert build_session().conf.get("spark.sql.session.timeZone") == time_zone != "UTC"


def test_overridden_config_is_restored_after_failure(spark):
    with pytest.raises(KeyError), overriding(
        spark, {SHUFFLE_PARTITIONS_KEY: "3", "spark.cartwake.other": "x"}
    ):
        assert spark.conf.get(SHUFFLE_PARTITIONS_KEY) == "3"
        raise KeyError
    assert spark.conf.get(SHUFFLE_PARTITIONS_KEY) == "8"
    assert spark.conf.get("spark.cartwake.other", None) is None


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(3).count, spark.range(1).count]) == [
        3,
        1,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(3).count, lambda: 1 / 0])


def test_intermediate_results_are_materialized_in_shared_dir(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        shared_dir in path
        for path in scratch.materialize_as_parquet(spark.range(3)).inputFiles()
    )
    assert values(scratch.materialize(spark.range(3))) == [0, 1, 2]
    assert shared_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_does_not_fall_back_to_local_dir():
    cluster_session = MagicMock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.sparkContext.getCheckpointDir.return_value = (
        cluster_session.conf.get.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_dir(cluster_session)


def test_cluster_rejects_dir_inaccessible_to_executors(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(scratch, "runs_on_one_machine", lambda session: False)
    scratch.require_shared_dir(spark, str(tmp_path / "mounted"))
    monkeypatch.setattr(DataFrameReader, "text", lambda reader, paths: spark.range(1))
    with pytest.raises(RuntimeError, match="own disk"):
        scratch.require_shared_dir(spark, str(tmp_path / "private"))


def test_temporary_steps_deletes_only_files_created_in_block(spark):
    retained_df = scratch.materialize_as_parquet(spark.range(3))
    with scratch.temporary_steps():
        temp_paths = scratch.materialize_as_parquet(retained_df).inputFiles()
    assert retained_df.count() == 3 and not any(
        files.exists(spark, path) for path in temp_paths
    )


def test_cloned_session_inherits_config_without_modifying_parent(spark):
    clone = clone_session(spark, {SHUFFLE_PARTITIONS_KEY: "3"})
    tz_key = "spark.sql.session.timeZone"
    assert (clone.conf.get(SHUFFLE_PARTITIONS_KEY), clone.conf.get(tz_key)) == (
        "3",
        spark.conf.get(tz_key),
    )
    assert spark.conf.get(SHUFFLE_PARTITIONS_KEY) == "8"
    assert rebind_to_session(clone, spark.range(2)).sparkSession is clone
