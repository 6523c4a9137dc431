"""Batch jobs that process the profile change feed."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from annals.dimension import VALIDITY_COLUMNS
from annals.operators import feed
from annals.plans.runs import feed_run
from annals.profiles import PROFILES, profile_schema
from annals.queries import inputs
from annals.queries.inputs import NEXT_RUN


def history_from_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store a daily history using only the change feed."""
    dimension = replace(PROFILES, schema=profile_schema(*VALIDITY_COLUMNS), stamp=None)
    store = inputs.new_store(spark, "daily_history")
    store.publish(feed.build_daily_history(inputs.changes(spark, data_dir), dimension))
    return store.read()


def apply_change_feed(
    spark: SparkSession, data_dir: str, run_date: date = NEXT_RUN
) -> DataFrame:
    """Apply the change feed's inserts, updates and deletes as a monthly run."""
    store = inputs.history_store(spark, data_dir)
    feed_run(store, inputs.changes(spark, data_dir), PROFILES, run_date)
    return store.read()


def profiles_as_known(
    spark: SparkSession,
    data_dir: str,
    valid_before: date = date(2018, 10, 1),
    known_on: Sequence[date] = (
        date(2018, 10, 1),
        date(2018, 10, 3),
        date(2018, 11, 1),
    ),
) -> DataFrame:
    """Return a bitemporal view: profiles at one valid time, as known on each ``known_on`` date."""
    changes = inputs.changes(spark, data_dir)
    columns = ["review_count", "useful", "fans", "average_stars"]
    return feed.get_bitemporal_state(changes, PROFILES, columns, valid_before, known_on)


def feed_snapshot_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the feed with every snapshot to find missing changes and bad snapshot rows."""
    changes = inputs.changes(spark, data_dir)
    snapshots = inputs.snapshots(spark, data_dir)
    return feed.find_snapshot_mismatches(changes, snapshots, PROFILES)
