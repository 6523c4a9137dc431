"""Tests for reruns, restarts, rejected runs and file-based runs. Corrupt records are synthetic."""

from datetime import datetime

import pytest

from annals import OPEN_END, first_run, monthly_run
from annals.plans import maintenance, runs
from annals.plans.current_table import upsert_pending
from tests.support import (
    ACCOUNTS,
    APR,
    APR_9,
    FEB,
    FEB_9,
    JAN,
    MAR,
    MAR_9,
    archive,
    bag,
    changes,
    data_files,
    make_history,
    reopen_store,
    snapshot,
)


def run(store, run_date, *rows):
    job = monthly_run if store.current else first_run
    return job(store, snapshot(store.spark, *rows), ACCOUNTS, run_date)


def test_first_run_overwrites_existing_history(spark, store):
    run(store, FEB, ("old", "x", 1))
    first_run(store, snapshot(spark, ("a", "x", 1), ("a", "x", 1)), ACCOUNTS, JAN)
    assert bag(store.read()) == bag([("a", "x", 1, JAN, OPEN_END)] * 2)


def test_monthly_run_rejects_missing_history_and_out_of_order_date(spark, store):
    with pytest.raises(LookupError):
        monthly_run(store, snapshot(spark), ACCOUNTS, JAN)
    run(store, FEB, ("a", "x", 1))
    with pytest.raises(ValueError, match="out of order"):
        run(store, JAN, ("a", "x", 1))


def test_identical_rerun_publishes_nothing(any_layout):
    run(any_layout, JAN, ("a", "x", 1), ("b", "x", 1))
    published_state = run(any_layout, FEB, ("a", "x", 2))
    reopened_store = reopen_store(any_layout)
    assert run(reopened_store, FEB, ("a", "x", 2)) == published_state
    assert reopened_store.abandoned_paths() == []


@pytest.mark.parametrize("retain", [None, 1])
def test_corrected_rerun_fully_replaces_faulty_run(any_layout, retain):
    run(any_layout, JAN, ("a", "x", 1), ("b", "x", 1), ("c", "x", 1))
    store = reopen_store(any_layout, retain=retain)
    run(store, FEB, ("a", "x", 0), ("c", "x", 0), ("stray", "x", 0))
    run(store, FEB, ("a", "x", 1), ("b", "x", 1), ("c", "x", 2))
    assert bag(store.read()) == bag(
        [
            ("a", "x", 1, JAN, OPEN_END),
            ("b", "x", 1, JAN, OPEN_END),
            ("c", "x", 1, JAN, FEB_9),
            ("c", "x", 2, FEB, OPEN_END),
        ]
    )


def test_rerun_preserves_intervening_repair(store):
    run(store, JAN, ("a", "x", 1), ("a", "x", 1))
    run(store, FEB, ("a", "x", 0))
    maintenance.repair_history(store, ACCOUNTS)
    run(store, FEB, ("a", "x", 1))
    assert bag(store.read()) == bag([("a", "x", 1, JAN, OPEN_END)])


def test_restart_processes_only_unpublished_runs(spark, any_layout):
    snapshots_df = archive(
        spark, {JAN: [("a", "x", 1)], FEB: [("a", "x", 2)], MAR: [("b", "x", 3)]}
    )
    run(any_layout, JAN, ("a", "x", 1))
    runs.stage_monthly_run(any_layout, snapshot(spark), ACCOUNTS, FEB)

    reopened_store = reopen_store(any_layout)
    assert bag(reopened_store.read()) == bag([("a", "x", 1, JAN, OPEN_END)])
    assert runs.catch_up(reopened_store, snapshots_df, ACCOUNTS) == [FEB, MAR]
    assert runs.catch_up(reopened_store, snapshots_df, ACCOUNTS) == []
    assert bag(reopened_store.read()) == bag(
        [
            ("a", "x", 1, JAN, FEB_9),
            ("a", "x", 2, FEB, MAR_9),
            ("b", "x", 3, MAR, OPEN_END),
        ]
    )
    assert len(reopened_store.abandoned_paths()) == 1


def test_partitioned_runs_do_not_rewrite_closed_version_files(spark, store):
    closed_rows = [("a", "x", 0, JAN, FEB_9), ("early", "x", 0, JAN, MAR_9)]
    store.publish(
        make_history(spark, *closed_rows, ("a", "x", 1, FEB, OPEN_END)),
        FEB,
        partition_by="exp_dt",
    )
    mtimes = {path: path.stat().st_mtime_ns for path in data_files(store)}
    run(store, MAR)
    run(store, APR, ("a", "x", 1))
    unchanged_files = {
        path
        for path in data_files(store)
        if mtimes.get(path) == path.stat().st_mtime_ns
    }
    assert unchanged_files == {
        path for path in mtimes if path.parent.name != f"exp_dt={OPEN_END}"
    }
    assert bag(store.read()) == bag(
        [*closed_rows, ("a", "x", 1, FEB, MAR_9), ("a", "x", 1, APR, OPEN_END)]
    )


def test_run_and_rerun_add_new_columns(spark, any_layout):
    closed_row = ("a", None, 0, JAN, FEB_9)
    any_layout.publish(
        make_history(spark, closed_row, ("a", None, 1, FEB, OPEN_END)).drop("label"),
        FEB,
    )
    run(any_layout, MAR, ("a", "wrong", 1))
    run(any_layout, MAR, ("a", "right", 1))
    assert bag(any_layout.read()) == bag([closed_row, ("a", "right", 1, FEB, OPEN_END)])


def test_renamed_column_is_not_treated_as_new_column(spark, store):
    history_df = make_history(spark, ("a", "x", 1, JAN, OPEN_END))
    store.publish(history_df.withColumnRenamed("label", "title"), JAN)
    with pytest.raises(ValueError, match="title"):
        run(store, FEB, ("a", "x", 1))


def test_snapshot_exceeding_missing_key_threshold_is_rejected(spark, store):
    accounts = [(str(i), "x", 1) for i in range(10)]
    run(store, JAN, *accounts)
    snapshots_df = archive(
        spark, {FEB: accounts[:6], MAR: accounts[:6] * 2, APR: accounts[:7]}
    )
    assert runs.catch_up(store, snapshots_df, ACCOUNTS, max_missing_share=0.3) == [APR]
    assert bag(runs.read_decisions(store)) == bag(
        [(FEB, 10, 6, 4, False), (MAR, 10, 6, 4, False), (APR, 10, 7, 3, True)]
    )
    assert bag(store.read().select("exp_dt")) == {(OPEN_END,): 7, (APR_9,): 3}


def test_feed_run_is_idempotent(spark, any_layout):
    run(any_layout, JAN, ("a", "x", 1), ("b", "x", 1), ("quiet", "x", 1))
    feed_df = changes(
        spark,
        (1, "U", datetime(2020, 2, 1), "a", "x", 2),
        (2, "D", datetime(2020, 2, 10, 23), "b", None, None),
        (3, "U", datetime(2020, 2, 11), "quiet", "x", 9),
    )
    published_state = runs.feed_run(any_layout, feed_df, ACCOUNTS, FEB)
    assert runs.feed_run(any_layout, feed_df, ACCOUNTS, FEB) == published_state
    assert bag(any_layout.read()) == bag(
        [
            ("a", "x", 1, JAN, FEB_9),
            ("a", "x", 2, FEB, OPEN_END),
            ("b", "x", 1, JAN, FEB_9),
            ("quiet", "x", 1, JAN, OPEN_END),
        ]
    )


def test_current_table_upserts_each_snapshot_once(spark, store):
    snapshots = {JAN: [("a", "x", 1), ("b", "x", 1)], FEB: [("b", "x", 1)]}
    upsert_pending(store, archive(spark, snapshots), ACCOUNTS)
    upsert_pending(store, archive(spark, snapshots | {MAR: [("a", None, 0)]}), ACCOUNTS)
    assert bag(store.read()) == bag(
        [("a", None, 0, JAN, MAR, 2, False), ("b", "x", 1, JAN, FEB, 2, True)]
    )
