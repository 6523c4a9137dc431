"""Tests for the ML models, using holdout data and brute-force baselines."""

from datetime import date, timedelta

import numpy as np
import pytest

from annals import OPEN_END
from annals.learning.jumps import detect_counter_anomalies
from annals.learning.segments import segment
from annals.profiles import ACTIVITY
from annals.queries import learning
from annals.queries.expected import render_sql, expected_sql
from annals.sources.files import unique_name
from tests.hostile import write_tables
from tests.support import (
    ACCOUNTS,
    JAN,
    archive,
    bag,
    run_duckdb_query,
    make_df,
    make_history,
)

NEXT_MONTH_SQL = render_sql("""
    WITH single AS (
        SELECT *, $compared_17 AS compared FROM user_snapshots
        QUALIFY count(*) OVER (PARTITION BY user_id, run_date) = 1
    )
    SELECT user_id, coalesce(july.review_count, 0) AS review_count,
           july.compared IS DISTINCT FROM august.compared AS changed
    FROM single july JOIN single august USING (user_id)
    WHERE july.run_date = DATE '2018-07-31' AND august.run_date = DATE '2018-08-31'
    """)
WRONGLY_ZEROED_SQL = render_sql("""
    SELECT user_id
    FROM ($next_snapshot) faulty JOIN late_snapshots corrected USING (user_id, run_date)
    WHERE faulty.useful = 0 AND corrected.useful >= 50
      AND user_id IN (SELECT user_id FROM user_history WHERE exp_dt = $open_end AND useful >= 50)
    """)


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


def area_under_curve(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def best_kmeans_cost(points, num_clusters, restarts=20):
    """Return the lowest k-means cost (sum of squared distances) across random restarts."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(restarts):
        centroids = rng.choice(np.unique(points, axis=0), num_clusters, replace=False)
        for _ in range(50):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = squared_distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == c].mean(axis=0) for c in np.unique(labels)]
            )
        costs.append(squared_distances.min(axis=1).sum())
    return min(costs)


def test_change_probabilities_generalize_to_holdout_month(spark, large_dir):
    predictions = learning.predict_next_change(spark, large_dir).toPandas()
    users = predictions.merge(run_duckdb_query(large_dir, NEXT_MONTH_SQL).to_pandas())
    assert users.change_probability.mean() == pytest.approx(
        users.changed.mean(), abs=0.03
    )
    baseline_auc = area_under_curve(users.review_count, users.changed)
    assert (
        area_under_curve(users.change_probability, users.changed) > baseline_auc + 0.01
    )


def test_predictions_are_deterministic_and_cover_all_active_users(spark, hostile_dir):
    first, second = (
        learning.predict_next_change(spark, hostile_dir).collect() for _ in range(2)
    )
    active_users = run_duckdb_query(
        hostile_dir, expected_sql("current_profiles")
    ).select(["user_id"])
    assert bag(row[:1] for row in first) == bag(active_users)
    assert all(0 < row.change_probability < 1 for row in first)
    assert sorted(first) == sorted(second)


def test_single_run_history_yields_uninformative_probability(spark, tmp_path):
    eff_dates = {"sound": JAN, "inverted": date(2100, 1, 1)}
    rows = [
        {"user_id": user, "eff_dt": eff_dates[user], "exp_dt": OPEN_END}
        for user in eff_dates
    ]
    write_tables(tmp_path, user_history=rows)
    assert bag(learning.predict_next_change(spark, str(tmp_path))) == bag(
        (u, 0.5) for u in eff_dates
    )


def test_segmentation_cost_is_close_to_best_kmeans_restart(spark, any_dir):
    table_name = unique_name("centres")
    assignments = learning.profile_segments(
        spark, any_dir, centres_table=table_name
    ).toPandas()
    profiles = run_duckdb_query(any_dir, expected_sql("current_profiles")).select(
        ["user_id", *ACTIVITY]
    )
    users = profiles.to_pandas().merge(assignments, validate="1:1")
    assert len(users) == len(assignments) == len(profiles)

    points = np.log1p(users[list(ACTIVITY)].astype(float).fillna(0).clip(lower=0))
    means = points.groupby(users.segment).mean()
    assert (
        list(means.index) == [1, 2, 3, 4, 5]
        and means.review_count.is_monotonic_increasing
    )
    residuals = points.to_numpy() - means.loc[users.segment].to_numpy()
    assert users.distance.to_numpy() == pytest.approx(
        np.linalg.norm(residuals, axis=1), abs=1e-9
    )
    assert (users.distance**2).sum() <= 1.05 * best_kmeans_cost(points.to_numpy(), 5)

    centroids = spark.table(table_name).orderBy("segment").select(*ACTIVITY).toPandas()
    assert centroids.to_numpy() == pytest.approx(means.to_numpy(), abs=1e-9)


@pytest.mark.parametrize("partitions", [1, 7])
def test_five_distinct_points_yield_five_segments_even_when_close(spark, partitions):
    counter_values = [None, -5, 0, 10**6, 10**6 + 1, 10**6 + 2, 10**6 + 3]
    entities_df = make_df(
        spark, enumerate(counter_values), "id INT, n INT"
    ).repartition(partitions)
    assignments = segment(entities_df, ["id"], ["n"], 5).members.orderBy("id").collect()
    assert [row.segment for row in assignments] == [1, 1, 1, 2, 3, 4, 5]


def test_segmentation_is_partition_independent_and_reports_non_convergence(
    spark, caplog
):
    feature_cols = [f"n{i}" for i in range(5)]
    feature_exprs = (
        f"int(exp(pmod(xxhash64(id, '{name}'), 1000) / 100)) AS {name}"
        for name in feature_cols
    )
    entities_df = spark.range(30_000).selectExpr("id", *feature_exprs)
    first, second = (
        segment(entities_df.repartition(n), ["id"], feature_cols, 5, 1) for n in (1, 7)
    )
    assert bag(first.centres) == bag(second.centres)
    assert not first.converged and "still moved after 1 iterations" in caplog.text


def test_flags_jumps_drops_and_negatives_but_not_steady_growth(spark):
    eff_dates = [date(2020, month, 1) for month in range(1, 7)]
    exp_dates = [eff_date - timedelta(days=1) for eff_date in eff_dates[1:]] + [
        OPEN_END
    ]
    new_balances = {
        "steady": 112,
        "idle": 110,
        "null": None,
        "jump": 900,
        "drop": 3,
        "negative": -1,
    }
    versions = [
        (key, "x", 100 + 2 * month, *validity)
        for key in new_balances
        for month, validity in enumerate(zip(eff_dates, exp_dates))
    ]
    rows = [(key, "x", value) for key, value in new_balances.items()] + [
        ("new", "x", 10**6)
    ]
    snapshots_df = archive(
        spark, {eff_dates[-1]: [("steady", "x", 0)], date(2020, 7, 1): rows * 2}
    )
    anomalies_df = detect_counter_anomalies(
        make_history(spark, *versions), snapshots_df, ACCOUNTS, ["balance"]
    )
    assert bag(anomalies_df.select("id", "finding")) == bag(
        (k, k) for k in ("jump", "drop", "negative")
    )


def test_detects_wrongly_zeroed_counters_with_high_recall_and_low_flag_rate(
    spark, large_dir
):
    anomalies = learning.suspicious_counter_jumps(spark, large_dir).toPandas()
    flagged_users = set(anomalies[anomalies.run_date == date(2018, 8, 31)].user_id)
    zeroed_users = set(
        run_duckdb_query(large_dir, WRONGLY_ZEROED_SQL)["user_id"].to_pylist()
    )
    assert len(zeroed_users & flagged_users) >= 0.9 * len(zeroed_users) > 0
    assert len(flagged_users) <= 0.05 * len(
        run_duckdb_query(large_dir, render_sql("$next_snapshot"))
    )


def test_flagged_values_are_out_of_range_on_adversarial_data(spark, hostile_dir):
    rows = learning.suspicious_counter_jumps(spark, hostile_dir).collect()
    assert set(bag(row[:3] for row in rows).values()) == {1}
    for row in rows:
        value = row.snapshot_value
        assert value < 0 or not row.plausible_from <= value <= row.plausible_to
