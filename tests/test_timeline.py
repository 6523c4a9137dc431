"""Test effective periods and temporal joins against brute-force daily and pairwise results."""

import random
from datetime import timedelta

import pytest
from pyspark.sql.functions import col

from annals import OPEN_END, as_of, current
from annals.operators.audits import find_gaps
from annals.operators.reshaping import bucketize_history, with_previous_and_current
from annals.operators.temporal_joins import as_of_join, overlap_join
from annals.operators.timeline import effective_periods
from tests.support import (
    ACCOUNTS,
    APR,
    APR_9,
    FEB,
    FEB_9,
    JAN,
    MAR,
    MAR_9,
    bag,
    make_df,
    make_history,
)

KEYS = ["busy"] * 6 + [None, *"abcdefghijk"]


def days(start, end):
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def generate_overlapping_versions(count, seed, shortest=-2):
    """Yield overlapping, nested and tied versions, with inverted ranges if ``shortest`` < 0."""
    rng = random.Random(seed)
    for i in range(count):
        start = rng.choice(days(JAN, APR))
        end = start + timedelta(
            days=rng.choice([rng.randint(shortest, 3), rng.randint(0, 30)])
        )
        yield rng.choice(KEYS), str(i % 3), i, start, end


VERSIONS = list(generate_overlapping_versions(200, seed=1))
EFFECTIVE_VERSION_BY_KEY_DAY = {
    (row[0], day): row
    for row in sorted(VERSIONS, key=lambda row: (*row[3:], *row[1:3]))
    for day in days(*row[3:])
    if row[0] is not None
}


@pytest.fixture(scope="module")
def damaged(spark):
    return make_history(spark, *VERSIONS)


def test_effective_periods_assign_one_version_per_key_and_day(damaged):
    periods = effective_periods(damaged, ACCOUNTS, ["balance"]).collect()
    actual = [
        (p.id, day, p.balance)
        for p in periods
        for day in days(p.valid_from, p.valid_to)
    ]
    assert bag(actual) == bag(
        (*key_day, row[2]) for key_day, row in EFFECTIVE_VERSION_BY_KEY_DAY.items()
    )


def test_as_of_returns_effective_versions(damaged):
    expected = (
        (day, *row)
        for (_, day), row in EFFECTIVE_VERSION_BY_KEY_DAY.items()
        if day in (FEB, MAR)
    )
    assert bag(as_of(damaged, ACCOUNTS, [FEB, MAR, FEB])) == bag(expected)


def test_find_gaps_returns_uncovered_days_between_versions(damaged):
    gap_days = [
        (key, d)
        for key, start, end, _ in find_gaps(damaged, ACCOUNTS).collect()
        for d in days(start, end)
    ]
    covered_days_by_key = {
        key: sorted(day for k, day in EFFECTIVE_VERSION_BY_KEY_DAY if k == key)
        for key, _ in EFFECTIVE_VERSION_BY_KEY_DAY
    }
    date_spine = {
        (key, day)
        for key, dates in covered_days_by_key.items()
        for day in days(dates[0], dates[-1])
    }
    assert bag(gap_days) == bag(date_spine - EFFECTIVE_VERSION_BY_KEY_DAY.keys())


def test_current_returns_latest_open_version(spark):
    history_df = make_history(
        spark,
        ("a", "x", 9, JAN, OPEN_END),
        ("a", "x", 1, FEB, OPEN_END),
        ("b", "x", 1, JAN, FEB_9),
    )
    assert bag(current(history_df, ACCOUNTS)) == bag([("a", "x", 1, FEB)])


@pytest.mark.usefixtures("any_size")
def test_as_of_join_returns_one_row_per_fact(spark, damaged):
    facts = [
        (key, day) for key in (*KEYS, "stranger") for day in (None, *days(JAN, APR))
    ]
    periods_df = effective_periods(damaged, ACCOUNTS, ["balance"]).drop(
        "eff_dt", "exp_dt"
    )
    joined_df = as_of_join(
        make_df(spark, facts, "id STRING, day DATE"), periods_df, ["id"], col("day")
    )
    balances = {
        key_day: row[2] for key_day, row in EFFECTIVE_VERSION_BY_KEY_DAY.items()
    }
    assert bag(joined_df) == bag((*fact, balances.get(fact)) for fact in facts)


@pytest.mark.usefixtures("any_size")
def test_overlap_join_returns_each_overlapping_pair_once(spark):
    left = list(generate_overlapping_versions(300, seed=2, shortest=0))
    right = list(generate_overlapping_versions(600, seed=3, shortest=0))
    joined_df = overlap_join(
        make_history(spark, *left).drop("label"),
        make_history(spark, *right).drop("label").toDF("id", "other", "first", "last"),
        ["id"],
        ("eff_dt", "exp_dt"),
        ("first", "last"),
    )
    assert bag(joined_df.select("balance", "other")) == bag(
        (a[2], b[2])
        for a in left
        for b in right
        if a[0] is not None and a[0] == b[0] and max(a[3], b[3]) <= min(a[4], b[4])
    )


def test_bucketize_history_splits_at_bucket_boundaries_and_preserves_gaps(spark):
    balances_by_key = {"a": [1, 9, 10, -1], "b": [1, "absent", 2, None]}
    months = [(JAN, FEB_9), (FEB, MAR_9), (MAR, APR_9), (APR, OPEN_END)]
    rows = [
        (key, "x", value, *month)
        for key in balances_by_key
        for value, month in zip(balances_by_key[key], months)
    ]
    history_df = make_history(spark, *(row for row in rows if row[2] != "absent"))
    assert bag(bucketize_history(history_df, ACCOUNTS, {"balance": [0, 10]})) == bag(
        [
            ("a", 0, JAN, MAR_9),
            ("a", 10, MAR, APR_9),
            ("a", None, APR, OPEN_END),
            ("b", 0, JAN, FEB_9),
            ("b", 0, MAR, APR_9),
            ("b", None, APR, OPEN_END),
        ]
    )


def test_previous_value_is_last_different_value(spark):
    history_df = make_history(
        spark,
        ("a", "x", 1, JAN, FEB_9),
        ("a", "x", 2, FEB, MAR_9),
        ("a", "y", 2, MAR, OPEN_END),
    )
    result_df = with_previous_and_current(history_df, ACCOUNTS, ["balance"]).drop(
        "id", "exp_dt"
    )
    assert bag(result_df) == bag([(JAN, 1, None, 2), (FEB, 2, 1, 2), (MAR, 2, 1, 2)])
