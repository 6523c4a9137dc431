"""Tests for physical plans: shuffle counts and column pruning."""

import re

import pytest

from annals import initial_history, merge_snapshot
from annals.queries.index import all_queries
from tests.support import ACCOUNTS, FEB, JAN, physical_plan

QUERIES = all_queries()

SHUFFLES = {
    "changed_values": 1,
    "changes_between_dates": 1,
    "coverage_gaps": 1,
    "current_profiles": 1,
    "history_integrity_audit": 1,
    "history_snapshot_reconcile": 1,
    "narrow_tracked_columns": 1,
    "profiles_as_known": 1,
    "profiles_as_of": 1,
    "rating_history": 1,
    "time_weighted_averages": 1,
    "version_deltas": 1,
    "monthly_merge_legacy_rules": 2,
    "reviews_point_in_time": 3,
}
# Expected (scans, shuffles) per interval join, given materialized intervals and no hot keys.
INTERVAL_JOINS = {
    "overlap_audit": (2, 2),
    "reviews_per_version": (3, 5),
    "join_two_histories": (2, 3),
}
COLUMNS_READ = {
    "approx_changed_users": {"user_id", "changed_at"},
    "assign_version_keys": {"user_id", "eff_dt", "exp_dt"},
    "cohort_retention": {"user_id", "eff_dt", "exp_dt"},
    "coverage_gaps": {"user_id", "eff_dt", "exp_dt"},
    "overlap_audit": {"user_id", "eff_dt", "exp_dt"},
    "run_movements": {"user_id", "eff_dt", "exp_dt"},
}


@pytest.mark.parametrize("name", SHUFFLES)
def test_per_key_operations_reuse_partitioning(spark, sample_dir, name):
    assert (
        physical_plan(QUERIES[name](spark, sample_dir)).count("Exchange")
        == SHUFFLES[name]
    )


@pytest.mark.parametrize("name", INTERVAL_JOINS)
def test_interval_joins_without_skew_use_plain_joins(spark, sample_dir, setting, name):
    result_df = QUERIES[name](spark, sample_dir)
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = physical_plan(result_df)
    assert (plan.count("FileScan"), plan.count("Exchange")) == INTERVAL_JOINS[name]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("hot_key", "scans", "pushed"), [("'hot'", 5, "EqualTo"), ("NULL", 4, "IsNull")]
)
def test_hot_key_adds_few_scans_to_merge(
    spark, tmp_path, setting, hot_key, scans, pushed
):
    setting("spark.sql.maxMetadataStringLength", "1000")
    snapshot_df = spark.range(900).selectExpr(
        f"IF(id % 3 = 0, {hot_key}, string(id)) AS id",
        "'x' AS label",
        "int(id) AS balance",
    )
    initial_history(snapshot_df, ACCOUNTS, JAN).write.orc(str(tmp_path / "rows"))
    history_df = spark.read.orc(str(tmp_path / "rows"))
    plan = physical_plan(merge_snapshot(history_df, history_df, ACCOUNTS, FEB))
    assert plan.count("FileScan") == scans
    assert len(re.findall(r"PushedFilters: .*\(id[,)]", plan)) == scans - 1
    assert re.search(rf"PushedFilters: .* {pushed}\(id[,)]", plan)


@pytest.mark.usefixtures("any_size")
@pytest.mark.parametrize("name", COLUMNS_READ)
def test_scans_prune_unused_columns(spark, hostile_dir, name):
    read_schemas = re.findall(
        "ReadSchema: struct<(.*)", physical_plan(QUERIES[name](spark, hostile_dir))
    )
    assert set(re.findall(r"(\w+):", ",".join(read_schemas))) == COLUMNS_READ[name]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name", ["changed_values", "coverage_gaps", "current_profiles"]
)
def test_hot_key_is_reduced_before_first_shuffle(spark, hostile_dir, name):
    first_stage = physical_plan(QUERIES[name](spark, hostile_dir)).rpartition(
        "Exchange"
    )[2]
    assert re.search("WindowGroupLimit .* Partial", first_stage)
