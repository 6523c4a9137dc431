"""Tests for merging a single snapshot into an SCD Type 2 history."""

from datetime import date

import pytest
from pyspark.sql.types import StructType

from annals import OPEN_END, Dimension, initial_history, merge_snapshot
from annals.operators.legacy import legacy_merge
from annals.operators.merge import merge_overwriting, merge_widening
from annals.operators.preview import outcome_counts
from annals.queries.merges import monthly_merge
from tests.support import (
    ACCOUNTS,
    FEB,
    FEB_9,
    JAN,
    MAR,
    MAR_9,
    bag,
    make_df,
    make_history,
    physical_plan,
    snapshot,
)

HISTORY_ROWS = [
    ("same", "x", 1, FEB, OPEN_END),
    ("same", "x", 0, JAN, FEB_9),
    ("relabelled", "old", 1, JAN, OPEN_END),
    ("changed", "x", 1, JAN, OPEN_END),
    ("gone", "x", 1, JAN, OPEN_END),
    ("back", "x", 1, JAN, FEB_9),
    ("still null", "x", None, JAN, OPEN_END),
    ("now null", "x", 1, JAN, OPEN_END),
    ("two open", "x", 1, JAN, OPEN_END),
    ("two open", "x", 2, FEB, OPEN_END),
    ("two open", "x", 2, FEB, OPEN_END),
    (None, "x", 1, JAN, OPEN_END),
]
SNAPSHOT_ROWS = [
    ("same", "x", 1),
    ("same", "x", 1),
    ("relabelled", "new", 1),
    ("changed", "x", 1),
    ("changed", "x", 2),
    ("back", "x", 1),
    ("still null", "x", None),
    ("now null", "x", None),
    ("two open", "x", 2),
    ("GONE", "x", 1),
    (None, "x", 1),
]
MERGED_ROWS = [
    ("same", "x", 1, FEB, OPEN_END),
    ("same", "x", 0, JAN, FEB_9),
    ("relabelled", "old", 1, JAN, OPEN_END),
    ("changed", "x", 1, JAN, MAR_9),
    ("changed", "x", 2, MAR, OPEN_END),
    ("gone", "x", 1, JAN, MAR_9),
    ("GONE", "x", 1, MAR, OPEN_END),
    ("back", "x", 1, JAN, FEB_9),
    ("back", "x", 1, MAR, OPEN_END),
    ("still null", "x", None, JAN, OPEN_END),
    ("now null", "x", 1, JAN, MAR_9),
    ("now null", "x", None, MAR, OPEN_END),
    ("two open", "x", 1, JAN, MAR_9),
    ("two open", "x", 2, FEB, OPEN_END),
    ("two open", "x", 2, FEB, OPEN_END),
    (None, "x", 1, JAN, MAR_9),
]


@pytest.fixture
def sides(spark):
    return make_history(spark, *HISTORY_ROWS), snapshot(spark, *SNAPSHOT_ROWS)


def test_initial_history_opens_version_for_every_row(spark):
    history_df = initial_history(snapshot(spark, *SNAPSHOT_ROWS), ACCOUNTS, JAN)
    assert bag(history_df) == bag((*row, JAN, OPEN_END) for row in SNAPSHOT_ROWS)


def test_merge_handles_all_change_types(sides):
    assert bag(merge_snapshot(*sides, ACCOUNTS, MAR)) == bag(MERGED_ROWS)


@pytest.mark.usefixtures("as_if_large")
def test_hot_key_handling_preserves_merge_result(sides):
    merged_df = merge_snapshot(*sides, ACCOUNTS, MAR)
    assert "BroadcastHashJoin" in physical_plan(merged_df)
    assert bag(merged_df) == bag(MERGED_ROWS)


def test_small_snapshot_is_broadcast_when_history_is_large(spark, sides):
    history_df, snapshot_df = sides
    expired_df = spark.range(1_000_000).selectExpr(
        "string(id)",
        "'padding'",
        "0",
        "date_from_unix_date(0)",
        "date_from_unix_date(id % 9)",
    )
    merged_df = merge_snapshot(history_df.union(expired_df), snapshot_df, ACCOUNTS, MAR)
    assert "BroadcastHashJoin" in physical_plan(merged_df)
    assert bag(merged_df.filter("label != 'padding'")) == bag(MERGED_ROWS)


def test_preview_counts_merge_outcomes(sides):
    counts = outcome_counts(*sides, ACCOUNTS, MAR).first().asDict()
    assert counts == {"unchanged": 5, "changed": 3, "missing": 2, "opened": 4}


def test_partial_snapshot_does_not_close_missing_keys(sides):
    merged_df = merge_snapshot(*sides, ACCOUNTS, MAR, close_missing=False)
    assert bag(merged_df) == bag(
        (*row[:-1], OPEN_END) if row[0] in ("gone", None) else row
        for row in MERGED_ROWS
    )


def test_merge_aligns_snapshot_column_order_and_types(spark):
    ratings_dim = Dimension.of(
        StructType().add("stars", "float").add("id", "string"), ["id"]
    )
    history_rows = [(3.7, "a", JAN, OPEN_END), (float("nan"), "b", JAN, OPEN_END)]
    history_df = make_df(spark, history_rows, ratings_dim.schema)
    snapshot_df = make_df(
        spark, [("a", 3.7), ("b", float("nan"))], "id STRING, stars DOUBLE"
    )
    assert bag(merge_snapshot(history_df, snapshot_df, ratings_dim, FEB)) == bag(
        history_df
    )


def test_merge_rejects_snapshot_with_missing_column(sides):
    history_df, snapshot_df = sides
    with pytest.raises(ValueError, match="balance"):
        merge_snapshot(history_df, snapshot_df.drop("balance"), ACCOUNTS, MAR)


def test_merge_supports_composite_key_and_column_names_that_need_quoting(spark):
    schema = (
        StructType()
        .add("shop no", "integer")
        .add("order", "string")
        .add("it's", "integer")
    )
    stock_dim = Dimension.of(schema, ["shop no", "order"])
    history_df = initial_history(
        make_df(spark, [(1, "a", 5), (2, "a", 5)], schema), stock_dim, JAN
    )
    snapshot_df = make_df(spark, [(1, "a", 5), (2, "a", 6), (3, None, 7)], schema)
    assert bag(merge_snapshot(history_df, snapshot_df, stock_dim, FEB)) == bag(
        [
            (1, "a", 5, JAN, OPEN_END),
            (2, "a", 5, JAN, FEB_9),
            (2, "a", 6, FEB, OPEN_END),
        ]
    )


def test_month_end_merges_produce_contiguous_versions(spark):
    schema = StructType.fromDDL(
        "user_id STRING, useful INT, elite STRING, average_stars FLOAT"
    )
    profiles_dim = Dimension.of(schema, ["user_id"], ["useful", "average_stars"])
    versions = [
        ("u", 0, "None", 5.0, date(2018, 7, 31), date(2018, 8, 30)),
        ("u", 2500, "2015 2016 2017", 4.5, date(2018, 8, 31), date(2018, 9, 29)),
        ("u", 3000, "2015 2016 2018", 3.5, date(2018, 9, 30), date(2018, 10, 30)),
        ("u", 3400, "2015 2017 2018", 4.0, date(2018, 10, 31), date(2099, 12, 31)),
    ]
    merged_df = make_df(spark, [], profiles_dim.schema)
    for *values, run_date, _ in versions:
        merged_df = merge_snapshot(
            merged_df, make_df(spark, [values], schema), profiles_dim, run_date
        )
    assert bag(merged_df) == bag(versions)


def test_type1_columns_are_also_overwritten_in_closed_versions(spark):
    history_df = make_history(
        spark,
        ("a", "x", 1, JAN, FEB_9),
        ("a", "x", 2, FEB, OPEN_END),
        ("b", "x", 1, JAN, FEB_9),
    )
    merged_df = merge_overwriting(
        history_df, snapshot(spark, ("a", None, 2)), ACCOUNTS, MAR, ["label"]
    )
    assert bag(merged_df) == bag(
        [
            ("a", None, 1, JAN, FEB_9),
            ("a", None, 2, FEB, OPEN_END),
            ("b", "x", 1, JAN, FEB_9),
        ]
    )


def test_added_column_does_not_open_new_version(spark):
    history_df = make_history(
        spark, ("a", None, 1, JAN, FEB_9), ("a", None, 2, FEB, OPEN_END)
    ).drop("label")
    all_tracked_dim = ACCOUNTS.tracking(["label", "balance"])
    merged_df = merge_widening(
        history_df, snapshot(spark, ("a", "new", 2)), all_tracked_dim, MAR
    )
    assert bag(merged_df) == bag(
        [("a", None, 1, JAN, FEB_9), ("a", "new", 2, FEB, OPEN_END)]
    )


def test_legacy_merge_preserves_known_defects(sides):
    merged_df = legacy_merge(*sides, ACCOUNTS, MAR, also_closing=["label"])
    branch_counts = bag(merged_df.select("id", "branch"))
    assert not {"still null", "now null"} & {key for key, _ in branch_counts}
    assert (
        branch_counts["relabelled", "unchanged"]
        == branch_counts["relabelled", "closed"]
        == 1
    )
    assert branch_counts["same", "unchanged"] == 2
    assert branch_counts[None, "opened"] == branch_counts[None, "closed"] == 1


def test_monthly_merge_shuffles_once_and_pushes_down_filters(spark, sample_dir):
    plan = physical_plan(monthly_merge(spark, sample_dir))
    assert plan.count("Exchange") == 1
    assert "EqualTo(exp_dt,2099-12-31)" in plan
    assert "EqualTo(run_date,2018-08-31)" in plan
