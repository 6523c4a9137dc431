"""Tests that hot keys are detected and distributed across partitions without changing results."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import desc, expr, last, lit, spark_partition_id

from annals import initial_history, merge_snapshot
from annals.operators.dedupe import (
    multiset_diff,
    top_row_per_key,
    get_discarded_duplicates,
)
from annals.operators.legacy import legacy_differences
from annals.operators.sequences import assign_range_slices, with_neighbour
from annals.operators.skew import (
    HotKeys,
    skew_safe_full_join,
    is_broadcastable,
    lookup_join,
)
from annals.operators.temporal_joins import (
    as_of_join,
    overlap_join,
    compute_time_bucket_boundaries,
)
from annals.operators.timeline import effective_periods, deduplicate_versions
from tests.support import ACCOUNTS, FEB, JAN, bag, physical_plan

ROW_COUNT = 6000


@pytest.fixture(autouse=True)
def fixed_tasks(as_if_large, setting):
    """Disable AQE, which would coalesce these small inputs into one partition and hide skew."""
    setting("spark.sql.adaptive.enabled", "false")


@pytest.fixture(scope="module", params=["'hot'", "NULL"])
def skewed(spark, request):
    """Return a snapshot in which one key accounts for a third of the rows."""
    key_expr = f"IF(id % 3 = 0, {request.param}, string(id DIV 3))"
    range_df = spark.range(0, ROW_COUNT, 1, 8)
    return range_df.selectExpr(
        f"{key_expr} AS id", "'x' AS label", "int(id) AS balance"
    )


def max_partition_rows(df):
    """Return the row count of the largest output partition."""
    partition_ids = (
        df.withColumn("task", spark_partition_id()).toArrow().select(["task"])
    )
    return max(bag(partition_ids).values())


def test_only_hot_key_is_detected(skewed):
    regular_df, hot_df = HotKeys.of(skewed, ["id"]).split(skewed)
    assert (regular_df.count(), hot_df.count()) == (ROW_COUNT * 2 // 3, ROW_COUNT // 3)
    assert not HotKeys.of(regular_df, ["id"])
    assert not HotKeys.of(skewed.limit(0), ["id"])


def test_highly_compressed_hot_key_is_reduced_before_shuffle(spark, setting, tmp_path):
    setting("spark.sql.autoBroadcastJoinThreshold", "10m")
    column_exprs = ("string(int(id < 9)) AS id", "'x' AS label", "1 AS balance")
    duplicates_df = spark.range(1_000_000).selectExpr(*column_exprs)
    initial_history(duplicates_df, ACCOUNTS, JAN).write.orc(str(tmp_path / "copies"))
    history_df = spark.read.orc(str(tmp_path / "copies"))
    assert is_broadcastable(history_df)
    first_stage = physical_plan(deduplicate_versions(history_df, ACCOUNTS)).rpartition(
        "Exchange"
    )[2]
    assert re.search("WindowGroupLimit .* Partial", first_stage)


def test_merge_distributes_hot_key_across_partitions(skewed):
    merged_df = merge_snapshot(
        initial_history(skewed, ACCOUNTS, JAN), skewed, ACCOUNTS, FEB
    )
    assert max_partition_rows(merged_df) < ROW_COUNT / 5


def test_as_of_join_distributes_hot_key_across_partitions(skewed):
    periods_df = effective_periods(initial_history(skewed, ACCOUNTS, JAN), ACCOUNTS, [])
    assert (
        max_partition_rows(as_of_join(skewed, periods_df, ["id"], lit(FEB)))
        < ROW_COUNT / 4
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_lookup_join_matches_plain_join(skewed, how):
    lookup_df = (
        skewed.filter("balance % 2 = 0").groupBy("id").count().filter("id != '7'")
    )
    joined_df = lookup_join(skewed, lookup_df, ["id"], how)
    assert bag(joined_df) == bag(skewed.join(lookup_df, "id", how))
    assert max_partition_rows(joined_df) < ROW_COUNT / 4


def test_lookup_join_keeps_duplicate_rows_distributed(spark):
    duplicates_df = spark.range(0, ROW_COUNT, 1, 8).selectExpr(
        "IF(id % 3 = 0, -1, id) AS id"
    )
    assert (
        max_partition_rows(
            lookup_join(duplicates_df, spark.range(-1, ROW_COUNT), ["id"])
        )
        < ROW_COUNT / 8
    )


def test_hot_key_matches_lookup_key_of_wider_type(spark):
    df = spark.range(ROW_COUNT).selectExpr("int(id % 2) AS id")
    assert (
        lookup_join(df, spark.range(0, 2**40, 2**39), ["id"], "inner").count()
        == ROW_COUNT / 2
    )


def test_hot_key_matches_lookup_key_under_collation(spark):
    df = spark.range(ROW_COUNT).selectExpr("chr(65 + id % 2) COLLATE UTF8_LCASE AS id")
    lookup_df = spark.range(1).selectExpr("chr(97 + id) COLLATE UTF8_LCASE AS id")
    assert len(HotKeys.of(df, ["id"]).slices) == 2
    assert lookup_join(df, lookup_df, ["id"], "inner").count() == ROW_COUNT / 2


def test_full_join_with_hot_keys_on_both_sides_matches_plain_join(spark, skewed):
    right_df = spark.range(40).selectExpr(
        "elt(int(id % 5) + 1, 'hot', '7', 'stranger', NULL, string(id)) AS id",
        "id AS number",
    )
    assert bag(skew_safe_full_join(skewed, right_df, ["id"])) == bag(
        skewed.join(right_df, "id", "full")
    )


def test_legacy_differences_counts_duplicate_pairs_without_join_explosion(spark):
    duplicates_df = spark.range(200_000).selectExpr(
        "'a' AS id", "'x' AS label", "1 AS balance"
    )
    diff_df = legacy_differences(
        initial_history(duplicates_df, ACCOUNTS, JAN), duplicates_df, ACCOUNTS, FEB
    )
    assert bag(diff_df.select("effect", "copies")) == bag(
        [("removed", 200_000 * 199_999)]
    )


def test_time_bucket_boundaries_are_computed_for_every_hot_key(spark):
    starts_df = spark.range(40 * 10_500).selectExpr(
        "id DIV 40 AS id", "int(id % 40) AS start"
    )
    assert bag(
        compute_time_bucket_boundaries(starts_df, ["id"], "start").selectExpr(
            "_cuts[0]"
        )
    ) == {(32,): 10_500}


def test_overlap_join_distributes_clustered_start_dates_with_outlier(spark):
    day_expr = "date_add(DATE'2000-01-01', int(IF(id = 0, -700000, id)))"
    left_df = spark.range(3000).selectExpr("'hot' AS id", f"{day_expr} AS day")
    right_df = left_df.toDF("id", "other")
    no_hot_keys = HotKeys(("id",))
    joined_df = overlap_join(
        left_df, right_df, ["id"], ("day", "day"), ("other", "other"), no_hot_keys
    )
    assert joined_df.count() == 3000
    assert max_partition_rows(joined_df) < 3000 / 4


def test_top_rows_plus_discarded_duplicates_equal_input(skewed):
    df = skewed.union(skewed)
    dedupe_args = (df, ["id"], ["balance"])
    assert bag(top_row_per_key(*dedupe_args)) + bag(
        get_discarded_duplicates(*dedupe_args)
    ) == bag(df)
    assert (
        max_partition_rows(get_discarded_duplicates(*dedupe_args)) < 2 * ROW_COUNT / 4
    )


@pytest.mark.parametrize("following", [False, True])
def test_with_neighbour_matches_plain_window_across_slices(skewed, following):
    df = skewed.fillna("hot")
    sparse_col = expr("IF(balance % 2100 = 0, balance, NULL)")
    window = Window.partitionBy("id").orderBy(
        desc("balance") if following else "balance"
    )
    expected_col = last(sparse_col, True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )

    sliced_df = assign_range_slices(df, ["id"], ["balance"])
    result_df = with_neighbour(
        sliced_df, ["id"], ["balance"], "near", sparse_col, following=following
    )
    assert bag(result_df.select("balance", "near")) == bag(
        df.select("balance", expected_col)
    )


def test_multiset_diff_preserves_count_of_heavily_duplicated_row(spark):
    old_df = spark.range(250_003).selectExpr("IF(id = 0, 'kept', NULL) AS value")
    new_df = spark.range(3).selectExpr(
        "elt(int(id) + 1, 'kept', NULL, 'fresh') AS value"
    )
    counts_df = multiset_diff(old_df, new_df).groupBy("value", "effect").count()
    assert bag(counts_df) == bag([(None, "removed", 250_001), ("fresh", "added", 1)])
