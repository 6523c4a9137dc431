"""Test the shared scratch directory and Spark session helpers."""

from threading import Barrier
from types import SimpleNamespace

import pytest

from annals.session import preferring, run_concurrently
from annals.sources.files import Location
from annals.workspace import materialize, new_folder, passing_tables
from tests.support import bag


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    assert bag(materialized_df) == bag(zip(range(3)))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_temporary_tables_are_deleted_on_context_exit(spark):
    retained_files = materialize(spark.range(3), "numbers").inputFiles()
    with passing_tables():
        temp_files = materialize(spark.range(3), "numbers").inputFiles()
    assert {
        path for path in retained_files + temp_files if Location(spark, path).exists()
    } == set(retained_files)


def test_new_folder_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_folder(SimpleNamespace(conf={}, sparkContext=spark_context), "anything")


def test_steps_run_concurrently_and_inherit_local_properties(spark):
    barrier = Barrier(2, timeout=60)

    def step():
        barrier.wait()
        return spark.sparkContext.getLocalProperty("owner")

    spark.sparkContext.setLocalProperty("owner", "test")
    assert run_concurrently(spark, step, step) == ["test", "test"]


def test_preferred_config_applies_only_to_unset_keys_and_resets_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with preferring(spark, {configured_key: "3", unset_key: "5"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "5")
    assert spark.conf.get(unset_key, None) is None
