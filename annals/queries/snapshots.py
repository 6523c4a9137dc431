"""Queries that detect changes between consecutive monthly snapshots."""

from pyspark.sql import DataFrame, SparkSession

from annals.operators import snapshots
from annals.plans.maintenance import rebuild
from annals.profiles import PROFILES, TRACKED_15, TRACKED_17
from annals.queries import inputs


def change_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, returning, changed, unchanged and missing users per snapshot, as a dry run."""
    return snapshots.change_class_counts(inputs.snapshots(spark, data_dir), PROFILES)


def changed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return column-level changes between snapshots, with old and new values."""
    return snapshots.changed_values(inputs.snapshots(spark, data_dir), PROFILES)


def tracked_set_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the versions that each set of tracked columns would open per run."""
    column_sets = {
        "tracked_15": TRACKED_15,
        "tracked_17": TRACKED_17,
        "with_name": (*TRACKED_17, "name"),
        "all_columns": PROFILES.attributes,
    }
    return snapshots.tracked_set_impact(
        inputs.snapshots(spark, data_dir), PROFILES, column_sets
    )


def snapshot_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish a change feed of inserts, updates and deletes from the snapshots."""
    store = inputs.new_store(spark, "snapshot_feed")
    changes = snapshots.build_change_feed(inputs.snapshots(spark, data_dir), PROFILES)
    store.publish(changes, partition_by="run_date")
    return store.read()


def elite_year_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when elite years were granted or revoked, which the history doesn't track."""
    return snapshots.listed_year_changes(
        inputs.snapshots(spark, data_dir), PROFILES, "elite"
    )


def backfill_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and store the full history from the snapshot archive in a single pass."""
    store = inputs.new_store(spark, "history")
    rebuild(store, inputs.snapshots(spark, data_dir), PROFILES)
    return store.read()
