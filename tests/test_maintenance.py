"""Tests for maintenance jobs: restatement, repair, erasure, archiving, migration and compaction."""

from datetime import date

import pytest
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from annals import OPEN_END, Dimension, Store, first_run, monthly_run
from annals.plans import maintenance, runs
from annals.profiles import FOLDER_PROFILES, PROFILES
from annals.sources.catalog import CatalogStore
from annals.sources.files import unique_name
from tests.support import (
    ACCOUNTS,
    APR,
    FEB,
    FEB_9,
    JAN,
    MAR,
    MAR_9,
    archive,
    bag,
    changes,
    data_files,
    make_df,
    make_history,
    reopen_store,
    snapshot,
)

VERSIONS = [
    ("a", "x", 1, JAN, FEB_9),
    ("a", "x", 2, FEB, MAR_9),
    ("a", "x", 3, MAR, OPEN_END),
    ("b", "x", 1, JAN, FEB_9),
]
SNAPSHOTS = {
    JAN: [("a", "x", 1), ("b", "x", 1)],
    FEB: [("a", "x", 2)],
    MAR: [("a", "x", 3)],
}
REQUESTS_SCHEMA = "erasure_id BIGINT, id STRING, requested_on DATE"


@pytest.fixture
def three_runs(spark, any_layout):
    first_run(any_layout, snapshot(spark, *SNAPSHOTS[JAN]), ACCOUNTS, JAN)
    runs.catch_up(any_layout, archive(spark, SNAPSHOTS), ACCOUNTS)
    return any_layout


@pytest.fixture
def live(spark, store):
    store.publish(make_history(spark, *VERSIONS), MAR)
    return store


@pytest.fixture
def cold(spark, tmp_path):
    return Store(spark, str(tmp_path / "archive"))


def test_restate_replays_later_runs_and_returns_diff(spark, three_runs):
    corrected_df = snapshot(spark, ("a", "x", 3))
    diff_df = maintenance.restate(
        three_runs, archive(spark, SNAPSHOTS), corrected_df, ACCOUNTS, FEB
    )
    restated_row = ("a", "x", 3, FEB, OPEN_END)
    assert bag(diff_df) == bag(
        [(*VERSIONS[1], "removed"), (*VERSIONS[2], "removed"), (*restated_row, "added")]
    )
    assert bag(three_runs.read()) == bag([VERSIONS[0], restated_row, VERSIONS[3]])
    assert three_runs.current.run_date == MAR


def test_restate_requires_published_run_and_later_snapshots(spark, live):
    incomplete_df = archive(spark, {FEB: SNAPSHOTS[FEB]})
    with pytest.raises(ValueError, match="not been published"):
        maintenance.restate(live, incomplete_df, snapshot(spark), ACCOUNTS, APR)
    with pytest.raises(ValueError, match="lacks"):
        maintenance.restate(live, incomplete_df, snapshot(spark), ACCOUNTS, JAN)


@pytest.mark.parametrize("retain", [None, 1])
def test_restate_with_same_data_replays_only_published_runs_in_original_mode(
    spark, store, retain
):
    may, june, july = (date(2020, month, 10) for month in (5, 6, 7))
    all_accounts = [(key, "x", 1) for key in "abcd"]
    rows_by_date = {
        JAN: all_accounts,
        FEB: [("a", "x", 2), *all_accounts[1:]],
        MAR: all_accounts[:1],
        APR: [("b", "x", 4)],
        may: [("c", "x", 5)],
        june: [(key, "renamed", 1) for key in "abcd"],
        july: all_accounts[:1],
    }
    snapshots_df = archive(spark, rows_by_date)
    dfs_by_date = {day: snapshot(spark, *rows_by_date[day]) for day in rows_by_date}
    store = reopen_store(store, retain=retain)
    first_run(store, dfs_by_date[JAN], ACCOUNTS, JAN)
    assert runs.catch_up(
        store, snapshots_df.filter(col("run_date") <= MAR), ACCOUNTS, 0.5
    ) == [FEB]
    monthly_run(store, dfs_by_date[APR], ACCOUNTS, APR, close_missing=False)
    rows_after_april = bag(store.read())
    maintenance.rebuild(store, snapshots_df.filter(col("run_date") <= APR), ACCOUNTS)
    assert bag(store.read()) == rows_after_april

    runs.overwriting_run(store, dfs_by_date[june], ACCOUNTS, june)
    maintenance.insert_skipped_run(store, dfs_by_date[may], ACCOUNTS, may, june)
    assert runs.catch_up(store, snapshots_df, ACCOUNTS, 0.5) == []
    assert (
        maintenance.apply_pending_snapshots(store, snapshots_df, ACCOUNTS).run_date
        == june
    )

    store, rows_before = reopen_store(store, retain=retain), bag(store.read())
    assert maintenance.restate(
        store, snapshots_df, dfs_by_date[FEB], ACCOUNTS, FEB
    ).isEmpty()
    assert bag(store.read()) == rows_before


def test_feed_run_blocks_restate_until_undone(spark, store):
    first_run(store, snapshot(spark, *SNAPSHOTS[JAN] * 2), ACCOUNTS, JAN)
    published_state = runs.feed_run(store, changes(spark), ACCOUNTS, FEB)
    unchanged_df = snapshot(spark, *SNAPSHOTS[JAN] * 2)
    restate_args = store, archive(spark, SNAPSHOTS), unchanged_df, ACCOUNTS, JAN
    with pytest.raises(ValueError, match=r"2020-02-10 \(feed\)"):
        maintenance.restate(*restate_args)
    assert reopen_store(store).current == published_state
    maintenance.undo_runs(store, FEB)
    assert maintenance.restate(*restate_args).isEmpty()


def test_run_dates_of_adopted_history_are_inferred_from_versions(spark, live):
    unapplied_snapshots = {date(2020, 2, 20): [("stray", "x", 0)]}
    snapshots_df = archive(spark, SNAPSHOTS | unapplied_snapshots)
    unchanged_df = snapshot(spark, *SNAPSHOTS[JAN])
    assert maintenance.restate(
        live, snapshots_df, unchanged_df, ACCOUNTS, JAN
    ).isEmpty()


def test_undone_runs_become_pending_again(spark, live):
    maintenance.undo_runs(live, FEB)
    assert runs.pending_run_dates(live, SNAPSHOTS) == [FEB, MAR]
    maintenance.apply_pending_snapshots(live, archive(spark, SNAPSHOTS), ACCOUNTS)
    assert bag(live.read()) == bag(VERSIONS)


def test_undo_and_insert_skipped_run_reject_unpublished_run_dates(spark, live):
    with pytest.raises(ValueError, match="not been published"):
        maintenance.undo_runs(live, APR)
    with pytest.raises(ValueError, match="not been published"):
        maintenance.insert_skipped_run(live, snapshot(spark), ACCOUNTS, MAR, APR)


def test_repair_quarantines_dropped_rows(spark, store):
    drop_reasons = {
        (None, "x", 1, JAN, OPEN_END): "missing_key",
        ("a", "x", 1, MAR, FEB): "inverted",
        ("a", "x", 9, JAN, FEB_9): "superseded",
        ("a", "x", 2, FEB, OPEN_END): "superseded",
    }
    retained_rows = [("a", "x", 1, JAN, OPEN_END), ("a", "x", 2, FEB, OPEN_END)]
    store.publish(make_history(spark, *drop_reasons, *retained_rows), MAR)
    quarantined_df = maintenance.repair_history(store, ACCOUNTS)
    assert bag(quarantined_df) == bag(
        (*row, reason) for row, reason in drop_reasons.items()
    )
    assert bag(store.read()) == bag([("a", "x", 1, JAN, FEB_9), retained_rows[1]])


def test_repair_that_fails_validation_is_not_published(spark, store, monkeypatch):
    corrupt_state = store.publish(make_history(spark, *VERSIONS, *VERSIONS), MAR)
    monkeypatch.setattr(maintenance, "repair", lambda df, _: df)
    with pytest.raises(RuntimeError):
        maintenance.repair_history(store, ACCOUNTS)
    assert reopen_store(store).current == corrupt_state


def test_erasure_applies_to_all_retained_states_and_returns_receipt(spark, three_runs):
    requests = [(1, "a", FEB), (2, "a", JAN), (3, "B", JAN), (4, None, JAN)]
    erasure = maintenance.erase_keys(
        three_runs, make_df(spark, requests, REQUESTS_SCHEMA), ACCOUNTS
    )
    assert bag(erasure.receipt) == bag([(1, 0), (2, 3), (3, 0), (4, 0)])
    assert erasure.leftover_paths == []

    all_files_df = spark.read.orc(
        str(three_runs.root / "data"), recursiveFileLookup=True
    )
    assert set(bag(all_files_df.select("id"))) == {("b",)}
    assert [
        bag(three_runs.read(state).select("exp_dt")) for state in three_runs.states
    ] == [
        {(OPEN_END,): 1},
        {(FEB_9,): 1},
        {(FEB_9,): 1},
    ]


def test_later_jobs_do_not_reinsert_erased_key(spark, live):
    maintenance.erase_keys(
        live, make_df(spark, [(1, "a", JAN)], REQUESTS_SCHEMA), ACCOUNTS
    )
    store = reopen_store(live)
    snapshots_df = archive(spark, SNAPSHOTS)
    erased_key_df = snapshot(spark, ("a", "x", 9))
    for job in (
        lambda: maintenance.restate(store, snapshots_df, erased_key_df, ACCOUNTS, FEB),
        lambda: maintenance.rebuild(store, snapshots_df, ACCOUNTS),
        lambda: maintenance.insert_skipped_run(
            store, erased_key_df, ACCOUNTS, MAR_9, MAR
        ),
        lambda: monthly_run(store, erased_key_df, ACCOUNTS, APR),
    ):
        job()
        assert bag(store.read()) == bag([VERSIONS[3]])


def test_erasure_reports_leftover_paths_from_earlier_runs(spark, live):
    erasure = maintenance.erase_keys(
        reopen_store(live), make_df(spark, [(1, "a", JAN)], REQUESTS_SCHEMA), ACCOUNTS
    )
    assert erasure.leftover_paths == live.paths(live.current)


def test_erasure_applies_to_archive(spark, live, cold):
    maintenance.archive_closed(live, cold, MAR_9)
    requests_df = make_df(spark, [(1, "a", JAN)], REQUESTS_SCHEMA)
    with pytest.raises(ValueError, match="archive"):
        maintenance.erase_keys(live, requests_df, ACCOUNTS)
    erasure = maintenance.erase_keys(live, requests_df, ACCOUNTS, cold)
    assert bag(erasure.receipt) == bag([(1, 3)])
    assert bag(maintenance.with_archive(live, cold)) == bag(
        [(*VERSIONS[3], "archive", 2020)]
    )


def test_incremental_archiving_is_idempotent(live, cold):
    for cutoff in (MAR_9, MAR_9, MAR, MAR):
        maintenance.archive_closed(live, cold, cutoff)
    assert bag(live.read()) == bag([VERSIONS[2]])
    assert bag(
        maintenance.with_archive(live, cold).drop("store", "archive_year")
    ) == bag(VERSIONS)


def test_archiving_recovers_from_failure_between_store_commits(live, cold, monkeypatch):
    def fail_publish(*_, **__):
        raise InterruptedError

    failing_store = reopen_store(live)
    monkeypatch.setattr(failing_store, "publish", fail_publish)
    with pytest.raises(InterruptedError):
        maintenance.archive_closed(failing_store, cold, MAR)
    maintenance.archive_closed(live, cold, MAR)
    assert bag(
        maintenance.with_archive(live, cold).drop("store", "archive_year")
    ) == bag(VERSIONS)


def test_runs_with_archived_versions_cannot_be_undone(spark, live, cold):
    maintenance.archive_closed(live, cold, MAR)
    with pytest.raises(ValueError, match="archive"):
        maintenance.undo_runs(live, FEB)
    with pytest.raises(ValueError, match="archive"):
        monthly_run(live, snapshot(spark), ACCOUNTS, MAR)


def test_jobs_that_would_modify_archived_versions_are_rejected(spark, live, cold):
    maintenance.archive_closed(live, cold, FEB)
    with pytest.raises(ValueError, match="archive"):
        maintenance.insert_skipped_run(
            live, snapshot(spark, ("a", "x", 1)), ACCOUNTS, FEB_9, FEB
        )
    with pytest.raises(ValueError, match="archive"):
        runs.overwriting_run(live, snapshot(spark, ("a", "renamed", 3)), ACCOUNTS, APR)
    maintenance.insert_skipped_run(
        live, snapshot(spark, ("a", "x", 2)), ACCOUNTS, MAR_9, MAR
    )
    assert bag(maintenance.read_full_history(live, cold)) == bag(VERSIONS)


def test_migration_includes_archive(spark, live, cold, tmp_path):
    schema = StructType.fromDDL("id STRING, label STRING, balance BIGINT")
    target_dim = Dimension.of(schema, ["id"])
    target_store = Store(spark, str(tmp_path / "target"))
    maintenance.archive_closed(live, cold, MAR)
    with pytest.raises(ValueError, match="archive"):
        maintenance.migrate(live, target_store, ACCOUNTS, target_dim)
    maintenance.migrate(live, target_store, ACCOUNTS, target_dim, cold)
    assert bag(maintenance.read_full_history(target_store, cold)) == bag(VERSIONS)
    assert dict(cold.read().dtypes)["balance"] == "bigint"
    with pytest.raises(ValueError, match="archive"):
        maintenance.erase_keys(
            target_store, make_df(spark, [(1, "a", JAN)], REQUESTS_SCHEMA), target_dim
        )


def test_rebuilt_history_has_no_archive(spark, live, cold):
    maintenance.archive_closed(live, cold, MAR)
    maintenance.rebuild(live, archive(spark, SNAPSHOTS), ACCOUNTS)
    assert bag(maintenance.with_archive(live, cold)) == bag(
        (*v, "live", None) for v in VERSIONS
    )


def test_compaction_balances_files_when_rows_are_identical(spark, store):
    store.publish(spark.range(0, 400, 1, 16).select(lit("copy").alias("id")), JAN)
    maintenance.compact(store, files=2)
    rows_per_file = bag(maintenance.with_file_numbers(store.read()).select("file_no"))
    assert len(data_files(store)) == 2
    assert (
        rows_per_file.total() == 400
        and min(rows_per_file[1,], rows_per_file[2,]) >= 180
    )


@pytest.mark.parametrize("in_catalog", [False, True])
def test_small_files_are_compacted_without_shuffle(
    spark, tmp_path, written_plans, in_catalog
):
    root = str(tmp_path / "small files")
    store = (
        CatalogStore(spark, unique_name("small"), root)
        if in_catalog
        else Store(spark, root)
    )
    df = spark.range(0, 600, 1, 12).selectExpr("nullif(id % 7, 0) AS id")
    store.publish(df, JAN)
    maintenance.compact(store, files=3)
    assert not any("Exchange" in plan for plan in written_plans)
    assert bag(store.read()) == bag(df)
    assert [file.suffixes[-2:] for file in data_files(store)] == [
        [".snappy", ".orc"]
    ] * 3
    rows_per_file = bag(maintenance.with_file_numbers(store.read()).select("file_no"))
    assert rows_per_file == {(1,): 200, (2,): 200, (3,): 200}


def test_compaction_splits_oversized_file(spark, store):
    store.publish(spark.range(0, 380, 1, 1).union(spark.range(380, 400, 1, 5)), JAN)
    maintenance.compact(store, files=2)
    assert bag(store.read()) == bag(zip(range(400)))
    rows_per_file = bag(maintenance.with_file_numbers(store.read()).select("file_no"))
    assert rows_per_file == {(1,): 200, (2,): 200}


def test_migration_rejects_source_with_missing_column(spark, store, cold):
    store.publish(make_df(spark, [], FOLDER_PROFILES.schema).drop("fans"), JAN)
    with pytest.raises(ValueError, match="fans"):
        maintenance.migrate(store, cold, FOLDER_PROFILES, PROFILES)
