"""Tests for publishing states to directories and catalog tables."""

import os
import re
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyarrow import orc
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from annals import OPEN_END, CatalogStore, Store, monthly_run
from annals.sources.files import unique_name
from tests.support import (
    ACCOUNTS,
    FEB,
    FEB_9,
    JAN,
    MAR,
    MAR_9,
    bag,
    data_files,
    make_history,
    physical_plan,
    reopen_store,
    snapshot,
)

OLD_ROWS = [("a", "x", 1, JAN, OPEN_END)]
NEW_ROWS = [("a", "x", 1, JAN, FEB_9), ("a", "x", 2, FEB, OPEN_END)]


@pytest.fixture
def table(spark, tmp_path):
    return CatalogStore(spark, unique_name("accounts"), str(tmp_path / "table"))


@pytest.fixture
def partitioned_table(spark, tmp_path):
    root = str(tmp_path / "it's partitioned")
    return CatalogStore(spark, unique_name("accounts"), root, partition_by="exp_dt")


@pytest.fixture(params=["store", "table", "partitioned_table"])
def any_store(request):
    return request.getfixturevalue(request.param)


def test_states_are_snappy_compressed_orc(spark, any_store):
    any_store.publish(make_history(spark, *NEW_ROWS), FEB)
    assert {orc.ORCFile(path).compression for path in data_files(any_store)} == {
        "SNAPPY"
    }
    assert bag(reopen_store(any_store).read()) == bag(NEW_ROWS)


def test_staged_rows_are_invisible_until_committed(spark, any_store):
    any_store.publish(make_history(spark, *OLD_ROWS), JAN)
    staged_state = any_store.stage(make_history(spark, *NEW_ROWS), FEB)
    assert bag(any_store.read()) == bag(reopen_store(any_store).read()) == bag(OLD_ROWS)
    any_store.commit(staged_state)
    assert bag(any_store.read()) == bag(NEW_ROWS)


def test_failed_write_leaves_previous_state_readable(spark, any_store):
    any_store.publish(make_history(spark, *OLD_ROWS), JAN)
    error_col = raise_error("failed on purpose").cast("string")
    failing_df = any_store.read().withColumn("label", error_col)
    with pytest.raises((PySparkException, Py4JJavaError), match="failed on purpose"):
        any_store.publish(failing_df, FEB)
    assert reopen_store(any_store).current.run_date == JAN
    assert bag(any_store.read()) == bag(OLD_ROWS)


def test_rollback_restores_previous_state_and_keeps_both_readable(spark, any_store):
    any_store.publish(make_history(spark, *OLD_ROWS), JAN)
    rolled_back_state = any_store.publish(make_history(spark, *NEW_ROWS), FEB)
    any_store.roll_back()
    assert bag(any_store.read()) == bag(OLD_ROWS)
    assert bag(any_store.read(rolled_back_state)) == bag(NEW_ROWS)
    with pytest.raises(LookupError):
        any_store.roll_back()


def test_reading_empty_store_raises(store):
    with pytest.raises(LookupError):
        store.read()


def test_stale_writer_fails_after_concurrent_commit(spark, store):
    stale_store = reopen_store(store)
    store.publish(make_history(spark, *OLD_ROWS), JAN)
    with pytest.raises(FileExistsError):
        stale_store.publish(make_history(spark, *NEW_ROWS), FEB)
    assert bag(reopen_store(store).read()) == bag(OLD_ROWS)


def test_retention_deletes_only_files_written_by_same_store_instance(spark, store):
    (existing_path,) = store.paths(store.publish(make_history(spark, *OLD_ROWS), JAN))
    reopened_store = reopen_store(store, retain=1)
    (owned_path,) = store.paths(
        reopened_store.publish(make_history(spark, *NEW_ROWS), FEB)
    )
    reopened_store.publish(make_history(spark, *NEW_ROWS), MAR)
    assert [state.run_date for state in reopen_store(store).states] == [MAR]
    assert not Path(owned_path).exists()
    assert reopened_store.abandoned_paths() == [existing_path]


def test_output_file_count_is_configurable(spark, store):
    store = reopen_store(store, files=2)
    store.publish(spark.range(100), JAN)
    assert len(data_files(store)) == 2


def test_files_per_partition_depend_on_size_not_task_count(spark, store):
    df = spark.range(0, 3200, 1, 16).selectExpr("id", "id % 18 AS day")
    store.publish(df, partition_by="day")
    assert len(data_files(store)) == 18
    store.publish(store.read(), files=2)
    assert 18 < len(data_files(store)) <= 36
    assert len({file.name.split("-")[1] for file in data_files(store)}) > 2


def test_runs_on_partitioned_table_do_not_rewrite_closed_version_files(
    spark, partitioned_table
):
    table_name = partitioned_table.name
    edge_case_rows = [("early", "x", 0, JAN, MAR_9), ("endless", "x", 0, JAN, None)]
    partitioned_table.publish(make_history(spark, *NEW_ROWS, *edge_case_rows), FEB)
    closed_files = {
        file for file in data_files(partitioned_table) if str(OPEN_END) not in str(file)
    }

    table = CatalogStore(spark, table_name, str(partitioned_table.root))
    monthly_run(table, snapshot(spark, ("a", "x", 3)), ACCOUNTS, MAR)
    assert closed_files < set(data_files(table))
    assert bag(spark.sql(f"SELECT * FROM {table_name}")) == bag(
        [
            NEW_ROWS[0],
            ("a", "x", 2, FEB, MAR_9),
            ("a", "x", 3, MAR, OPEN_END),
            *edge_case_rows,
        ]
    )
    current_df = spark.sql(f"SELECT * FROM {table_name} WHERE exp_dt = '{OPEN_END}'")
    assert re.search(r"PartitionFilters: \[[^]]*exp_dt", physical_plan(current_df))


def test_partitioned_store_rejects_existing_unpartitioned_table(spark, table, tmp_path):
    table.publish(make_history(spark, *OLD_ROWS), JAN)
    for root in (table.root, tmp_path / "other"):
        with pytest.raises(ValueError, match="partitioned"):
            CatalogStore(spark, table.name, str(root), partition_by="exp_dt")


def test_adopted_directory_is_read_in_place_and_never_deleted(spark, store, tmp_path):
    existing_dir = str(tmp_path / "existing")
    make_history(spark, *OLD_ROWS).write.orc(existing_dir)
    store = reopen_store(store, retain=1)
    store.adopt(existing_dir, JAN)
    store.publish(store.read().withColumn("balance", lit(2)), FEB)
    assert bag(spark.read.orc(existing_dir)) == bag(OLD_ROWS)
    with pytest.raises(ValueError):
        store.adopt(existing_dir, MAR)


def test_store_path_supports_spaces_and_special_characters(spark, tmp_path):
    store = Store(
        spark, str(tmp_path / "my store" / "site=a%20b"), partition_by="exp_dt"
    )
    store.publish(make_history(spark, *NEW_ROWS), FEB)
    assert bag(reopen_store(store).read()) == bag(NEW_ROWS)


def test_table_resolves_columns_by_name_and_is_queryable_with_sql(spark, table):
    table.create(ACCOUNTS.schema)
    reordered_df = make_history(spark, *NEW_ROWS).selectExpr(
        "exp_dt", "eff_dt", "bigint(balance) AS balance", "label", "id"
    )
    table.publish(reordered_df, FEB)
    assert bag(spark.sql(f"SELECT * FROM {table.name}")) == bag(NEW_ROWS)


def test_table_supports_relative_path(spark, tmp_path):
    table = CatalogStore(spark, unique_name("accounts"), os.path.relpath(tmp_path))
    table.publish(make_history(spark, *OLD_ROWS), JAN)
    table.publish(make_history(spark, *NEW_ROWS), FEB)
    assert bag(spark.table(table.name)) == bag(NEW_ROWS)


def test_table_rejects_missing_and_unknown_columns(spark, table):
    table.create(ACCOUNTS.schema)
    with pytest.raises(ValueError, match="label"):
        table.publish(make_history(spark, *OLD_ROWS).drop("label"), JAN)
    with pytest.raises(ValueError, match="extra"):
        table.publish(make_history(spark, *OLD_ROWS).withColumn("extra", lit(1)), JAN)


def test_table_syncs_with_commit_log_after_interrupted_publish(spark, table):
    table.publish(make_history(spark, *OLD_ROWS), JAN)
    Store(spark, str(table.root)).publish(make_history(spark, *NEW_ROWS), FEB)
    CatalogStore(spark, table.name, str(table.root))
    assert bag(spark.table(table.name)) == bag(NEW_ROWS)


def test_table_written_by_other_jobs_can_be_adopted(spark, tmp_path):
    table_name = unique_name("accounts")
    make_history(spark, *OLD_ROWS).write.saveAsTable(
        table_name, "orc", path=str(tmp_path / "old table")
    )
    table = CatalogStore(spark, table_name, str(tmp_path / "store"))
    table.adopt(table.location(), JAN)
    assert bag(spark.table(table_name)) == bag(OLD_ROWS)
    table.publish(make_history(spark, *NEW_ROWS), FEB)
    assert bag(spark.table(table_name)) == bag(NEW_ROWS)


@pytest.mark.parametrize(
    "storage", ["USING parquet", "USING orc PARTITIONED BY (exp_dt)"]
)
def test_table_with_incompatible_format_or_partitioning_is_rejected(
    spark, tmp_path, storage
):
    table_name = unique_name("accounts")
    spark.sql(f"CREATE TABLE {table_name} (id STRING, exp_dt DATE) {storage}")
    with pytest.raises(ValueError, match="ORC"):
        CatalogStore(spark, table_name, str(tmp_path))
