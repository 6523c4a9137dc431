"""Test that streaming results do not depend on input batching, ordering or replays."""

import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from annals import Store
from annals.operators.timeline import effective_periods
from annals.plans.runs import read_decisions
from annals.profiles import PROFILES
from annals.queries import inputs
from annals.queries.expected import expected_sql
from annals.sources.tables import SCHEMAS, table_path
from annals.streaming.batches import append_with_tiered_compaction, parquet_stream
from annals.streaming.feed import CurrentTable, ExactHistory
from annals.streaming.lookup import process_review_stream
from annals.streaming.monitor import follow_daily_counts
from tests.support import (
    ACCOUNTS,
    JAN,
    assert_matches_sql,
    bag,
    changes,
    data_files,
    make_history,
    physical_plan,
    reopen_store,
)

ONE, TWO, THREE = (datetime(2020, 1, 10, hour) for hour in (1, 2, 3))


class StopsAfterCommit(Store):
    """Simulate a failure after a batch is committed but before Spark checkpoints it."""

    def commit(self, state):
        super().commit(state)
        raise InterruptedError("stopped on purpose")


class StopsBeforeCommit(Store):
    """Simulate a failure after a batch is written but before it is committed."""

    def commit(self, state):
        raise InterruptedError("stopped on purpose")


@pytest.fixture
def rough_ride(spark, hostile_dir, store, tmp_path):
    """Stream a table in three random batches, failing and restarting the job on the first two."""

    def run_with_failures(table_name, job):
        table = pq.read_table(table_path(hostile_dir, table_name))
        shuffled_indices = random.Random(0).sample(range(len(table)), len(table))
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()
        stream = parquet_stream(spark, str(input_dir), SCHEMAS[table_name])
        for batch_id, failing_store_cls in enumerate(
            [StopsBeforeCommit, StopsAfterCommit, None]
        ):
            pq.write_table(
                table.take(shuffled_indices[batch_id::3]),
                input_dir / f"{batch_id}.parquet",
            )
            if failing_store_cls:
                with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                    job(stream, failing_store_cls(spark, str(store.root)))
            job(stream, reopen_store(store))
        return reopen_store(store)

    return run_with_failures


@pytest.mark.parametrize(
    ("kind", "query"),
    [
        (CurrentTable, "stream_current_profiles"),
        (ExactHistory, "stream_changes_to_history"),
    ],
)
def test_cdc_tables_are_correct_after_restarts_and_compaction(
    rough_ride, hostile_dir, kind, query
):
    def job(stream, store):
        kind(store, PROFILES, max_increments=1).follow(stream)

    store = rough_ride("profile_changes", job)
    assert store.current.writes <= 2
    assert_matches_sql(kind(store, PROFILES).read(), hostile_dir, expected_sql(query))


def test_daily_counts_are_correct_after_restarts(rough_ride, hostile_dir):
    counts_df = rough_ride("profile_changes", follow_daily_counts).read()
    assert_matches_sql(
        counts_df, hostile_dir, expected_sql("stream_daily_change_counts")
    )


def test_daily_counts_are_not_aggregated_in_write_stage(
    spark, store, tmp_path, written_plans
):
    changes_df = changes(spark, (1, "I", ONE, "a", "x", 1), (2, "U", TWO, "a", "x", 2))
    changes_df.write.parquet(str(tmp_path / "inbox"))
    follow_daily_counts(
        parquet_stream(spark, str(tmp_path / "inbox"), changes_df.schema), store
    )
    assert bag(store.read()) == bag([(JAN, 2, 1, 1, 0, 0)])
    assert len(data_files(store)) == 1
    (plan,) = written_plans
    assert "Aggregate" not in plan.partition("Exchange")[0]


def test_enriched_reviews_are_correct_after_restarts(spark, rough_ride, hostile_dir):
    periods_df = effective_periods(
        inputs.read_history(spark, hostile_dir), PROFILES, ["name"]
    )
    store = rough_ride(
        "reviews",
        lambda stream, store: process_review_stream(stream, periods_df, store),
    )
    assert_matches_sql(store.read(), hostile_dir, expected_sql("stream_review_lookup"))


def test_late_change_turns_noop_update_into_new_version(spark, store):
    table = ExactHistory(store, ACCOUNTS)
    table.apply(
        changes(spark, (1, "I", ONE, "a", "x", 1), (3, "U", THREE, "a", "x", 1))
    )
    assert bag(table.read()) == bag([(1, "a", "x", 1, ONE, None)])
    table.apply(changes(spark, (2, "U", TWO, "a", "x", 2)))
    assert bag(table.read()) == bag(
        [
            (1, "a", "x", 1, ONE, TWO),
            (2, "a", "x", 2, TWO, THREE),
            (3, "a", "x", 1, THREE, None),
        ]
    )


def hour(number):
    return ONE + timedelta(hours=number)


def hourly_changes(spark, hours):
    return changes(spark, *((n, "U", hour(n), "a", "x", n) for n in hours))


def hourly_versions(hours):
    hours = sorted(hours)
    end_times = [*map(hour, hours[1:]), None]
    return [(n, "a", "x", n, hour(n), end) for n, end in zip(hours, end_times)]


@pytest.mark.usefixtures("any_size")
def test_large_late_batches_are_deduplicated_and_read_without_shuffle(spark, store):
    table = ExactHistory(store, ACCOUNTS)
    for hours in ([0, 1, 2, 8, 9], [5, 7, 8], [3, 4, 6]):
        table.apply(hourly_changes(spark, hours))
    assert bag(table.read()) == bag(hourly_versions(range(10)))
    assert store.read().count() == 10
    assert "Exchange" not in physical_plan(table.read())


def test_small_batch_appends_and_large_batch_compacts_retractions(spark, store):
    table = ExactHistory(store, ACCOUNTS)
    seen_hours = set()
    for hours, expected_writes in (
        ([], 0),
        (range(0, 20, 2), 1),
        ([13], 2),
        (range(17, 30), 1),
        ([], 1),
    ):
        table.apply(hourly_changes(spark, hours))
        seen_hours.update(hours)
        assert store.current.writes == expected_writes
        assert bag(table.read()) == bag(hourly_versions(seen_hours))


def test_appended_history_is_correct_after_restarts_and_compaction(
    rough_ride, hostile_dir
):
    def job(stream, store):
        ExactHistory(store, PROFILES, max_increments=1, rewrite_share=100).follow(
            stream
        )

    versions_df = ExactHistory(rough_ride("profile_changes", job), PROFILES).read()
    assert_matches_sql(
        versions_df, hostile_dir, expected_sql("stream_changes_to_history")
    )


def test_late_change_does_not_restore_deleted_key(spark, store):
    table = CurrentTable(store, ACCOUNTS, max_increments=0)
    table.apply(changes(spark, (2, "D", TWO, "a", None, None)))
    table.apply(changes(spark, (3, "U", THREE, "b", "x", 1)))
    table.apply(changes(spark, (1, "I", ONE, "a", "x", 1)))
    assert bag(table.read()) == bag([("b", "x", 1, 3, THREE)])


def test_tiered_compaction_limits_data_directory_count(spark, store):
    store = reopen_store(store, retain=1)
    for batch_id in range(50):
        append_with_tiered_compaction(
            store, spark.range(batch_id, batch_id + 1, numPartitions=1)
        )
        assert len((store.root / "data").names()) <= 8
    assert bag(store.read()) == bag(zip(range(50)))
