"""Tests for reports, using small inputs and hand-computed expected results."""

from datetime import datetime

from annals import OPEN_END
from annals.operators.audits import find_overlaps
from annals.operators.legacy import legacy_differences
from annals.operators.reviews import find_reassigned_reviews, reviews_per_version
from annals.operators.trends import column_volatility
from annals.sources.tables import SCHEMAS
from tests.support import (
    ACCOUNTS,
    APR,
    FEB,
    FEB_9,
    JAN,
    MAR,
    MAR_9,
    bag,
    make_df,
    make_history,
    snapshot,
)

VERSIONS_SCHEMA = "user_id STRING, eff_dt DATE, exp_dt DATE"


def make_reviews(spark, *rows):
    """Build reviews timestamped at noon from (review_id, user_id, business_id, stars, day) rows."""
    timestamped_rows = [
        (*row, datetime(day.year, day.month, day.day, 12)) for *row, day in rows
    ]
    return make_df(spark, timestamped_rows, SCHEMAS["reviews"])


def test_legacy_differences(spark):
    keys = ("same", "null", "twice", "name")
    history_df = make_history(spark, *((key, "x", 1, JAN, OPEN_END) for key in keys))
    snapshot_df = snapshot(
        spark,
        ("same", "x", 1),
        ("null", "x", None),
        *[("twice", "x", 1)] * 3,
        ("name", "y", 1),
    )
    assert bag(
        legacy_differences(history_df, snapshot_df, ACCOUNTS, FEB, ["label"])
    ) == bag(
        [
            ("null", "x", 1, JAN, FEB_9, "added", 1),
            ("null", "x", None, FEB, OPEN_END, "added", 1),
            ("twice", "x", 1, JAN, OPEN_END, "removed", 2),
            ("name", "x", 1, JAN, FEB_9, "removed", 1),
        ]
    )


def test_column_volatility(spark):
    history_df = make_history(
        spark,
        ("a", "x", 1, JAN, FEB_9),
        ("a", "x", None, FEB, MAR_9),
        ("a", "y", 2, MAR, OPEN_END),
        ("after a gap", "x", 1, JAN, FEB_9),
        ("after a gap", "y", 1, MAR, OPEN_END),
    )
    volatility_df = column_volatility(
        history_df, ACCOUNTS.tracking(["label", "balance"])
    )
    assert bag(volatility_df) == bag([("label", 1, 0), ("balance", 2, 1)])


def test_find_reassigned_reviews(spark):
    before_df = make_df(
        spark, [("a", JAN, OPEN_END), ("b", JAN, OPEN_END)], VERSIONS_SCHEMA
    )
    after_df = make_df(
        spark,
        [("a", JAN, FEB_9), ("a", FEB, OPEN_END), ("b", JAN, FEB_9)],
        VERSIONS_SCHEMA,
    )
    reviews_df = make_reviews(
        spark,
        (1, "a", 1, 5, FEB_9),
        *[(2, "a", 1, 5, FEB)] * 2,
        (3, "b", 1, 5, MAR),
        (4, "c", 1, 5, MAR),
    )
    reassigned_df = find_reassigned_reviews(reviews_df, before_df, after_df).drop(
        "user_id", "written_at"
    )
    assert bag(reassigned_df) == bag([(2, JAN, FEB), (3, JAN, None)])


def test_reviews_per_version(spark):
    history_df = make_df(
        spark,
        [("a", JAN, FEB_9), ("a", FEB, MAR_9), ("a", APR, OPEN_END)],
        VERSIONS_SCHEMA,
    )
    reviews_df = make_reviews(
        spark,
        *[(1, "a", 7, 5, JAN)] * 2,
        (2, "a", 7, 2, FEB_9),
        (3, "a", 7, None, FEB),
        (4, "a", 8, 4, MAR_9),
        (5, "a", 9, 1, MAR),
    )
    assert bag(reviews_per_version(reviews_df, history_df)) == bag(
        [
            ("a", JAN, FEB_9, 2, 1, 3.5),
            ("a", FEB, MAR_9, 2, 2, 4.0),
            ("a", APR, OPEN_END, 0, 0, None),
        ]
    )


def test_find_overlaps(spark):
    rows = [
        *[("a", "x", 1, JAN, FEB)] * 2,
        ("a", "x", 2, FEB, MAR_9),
        ("a", "x", 3, MAR, OPEN_END),
    ]
    assert bag(find_overlaps(make_history(spark, *rows), ACCOUNTS)) == bag(
        [("a", JAN, FEB, FEB, MAR_9, 1)]
    )
