"""Data quality audits of the stored history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from annals.operators import audits
from annals.profiles import PROFILES
from annals.queries import inputs
from annals.queries.inputs import LAST_STORED_RUN


def history_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users whose rows violate the history's integrity constraints."""
    return audits.find_integrity_violations(
        inputs.read_history(spark, data_dir), PROFILES
    )


def overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of overlapping versions per user, which would double-count joined facts."""
    return audits.find_overlaps(inputs.read_history(spark, data_dir), PROFILES)


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps between a user's versions, where the user was absent and later returned."""
    return audits.find_gaps(inputs.read_history(spark, data_dir), PROFILES)


def history_snapshot_reconcile(
    spark: SparkSession, data_dir: str, run_date: date = LAST_STORED_RUN
) -> DataFrame:
    """Reconcile the history with the snapshot of its last run and return mismatched users."""
    snapshot = inputs.snapshot(spark, data_dir, run_date)
    return audits.find_snapshot_mismatches(
        inputs.read_history(spark, data_dir), snapshot, PROFILES, run_date
    )
