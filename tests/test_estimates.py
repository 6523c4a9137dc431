"""Tests for approximate queries against exact results on sample and adversarial datasets."""

from collections import Counter, defaultdict
from math import sqrt

import pytest

from annals.profiles import COUNTERS
from annals.queries import estimates
from annals.queries.expected import expected_sql
from tests.support import bag, run_duckdb_query


def rows_per_month_and_user(data_dir):
    counts_by_month = defaultdict(Counter)
    for change in run_duckdb_query(
        data_dir, "SELECT changed_at, user_id FROM profile_changes"
    ).to_pylist():
        if change["user_id"] is not None:
            counts_by_month[change["changed_at"].date().replace(day=1)][
                change["user_id"]
            ] += 1
    return dict(sorted(counts_by_month.items()))


def test_distinct_user_counts_are_within_five_percent(spark, any_dir):
    counts_by_month = rows_per_month_and_user(any_dir)
    rows = sorted(estimates.approx_changed_users(spark, any_dir).collect())
    assert [row.change_month for row in rows] == list(counts_by_month)
    cumulative_users = set()
    for row, user_counts in zip(rows, counts_by_month.values()):
        cumulative_users |= user_counts.keys()
        assert row.feed_rows == user_counts.total()
        assert row.month_users == pytest.approx(len(user_counts), rel=0.05)
        assert row.users_so_far == pytest.approx(len(cumulative_users), rel=0.05)


def test_finds_all_heavy_hitters_with_bounded_count_error(spark, any_dir):
    rows = estimates.frequent_changers(spark, any_dir).collect()
    for month, user_counts in rows_per_month_and_user(any_dir).items():
        total = user_counts.total()
        heavy_hitters = {row.user_id: row for row in rows if row.change_month == month}
        assert {
            user for user in user_counts if user_counts[user] >= 0.01 * total
        } <= heavy_hitters.keys()
        for user, row in heavy_hitters.items():
            assert row.month_rows == total
            assert user_counts[user] >= 0.005 * total
            assert row.estimated_rows == pytest.approx(
                user_counts[user], abs=0.005 * total
            )


def test_quantile_rank_error_is_within_half_a_percentage_point(spark, any_dir):
    grouped_values = defaultdict(list)
    for row in run_duckdb_query(any_dir, "FROM user_snapshots").to_pylist():
        for counter in COUNTERS:
            if row[counter] is not None:
                grouped_values[row["run_date"], counter].append(row[counter])

    rows = estimates.approx_snapshot_quantiles(spark, any_dir).collect()
    assert bag(row[:3] for row in rows) == bag(
        (*key, pct) for key in grouped_values for pct in (50, 90, 99)
    )
    for run_date, counter, pct, value_count, estimate in rows:
        values = grouped_values[run_date, counter]
        assert value_count == len(values) and estimate in values
        assert (
            100 * sum(value < estimate for value in values) <= (pct + 0.5) * value_count
        )
        assert (
            100 * sum(value <= estimate for value in values)
            >= (pct - 0.5) * value_count
        )


def test_ten_percent_sample_approximates_change_rate(spark, any_dir):
    exact_rows = (
        run_duckdb_query(any_dir, expected_sql("change_class_counts"))
        .sort_by("run_date")
        .to_pylist()[1:]
    )
    rows = sorted(estimates.sampled_change_rate(spark, any_dir).collect())
    for row, exact in zip(rows, exact_rows, strict=True):
        retained_users = exact["changed_users"] + exact["unchanged_users"]
        assert row.run_date == exact["run_date"]
        assert row.sampled_users == pytest.approx(
            retained_users / 10, abs=1.5 * sqrt(retained_users) + 1
        )
        change_rate = exact["changed_users"] / retained_users
        tolerance = 2.5 / sqrt(max(row.sampled_users, 1))
        assert row.changed_share == (
            pytest.approx(change_rate, abs=tolerance) if row.sampled_users else None
        )
