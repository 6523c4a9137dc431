"""Low-cost approximate queries for sizing runs and monitoring distributions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from annals.operators import sketches, snapshots
from annals.profiles import COUNTERS, PROFILES
from annals.queries import inputs


def approx_changed_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly and cumulative distinct counts of changed users."""
    return sketches.approx_monthly_distinct_keys(
        inputs.changes(spark, data_dir), "user_id"
    )


def approx_snapshot_quantiles(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate percentiles of each counter in each snapshot."""
    return sketches.snapshot_quantiles(
        inputs.snapshots(spark, data_dir), COUNTERS, percents
    )


def frequent_changers(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find the heavy-hitter users in each month's change feed, who would bloat the history."""
    return sketches.frequent_keys(inputs.changes(spark, data_dir), "user_id", share)


def sampled_change_rate(
    spark: SparkSession, data_dir: str, one_in: int = 10
) -> DataFrame:
    """Estimate the fraction of users changed per run, sampling the same users in all snapshots."""
    return snapshots.sampled_change_rate(
        inputs.snapshots(spark, data_dir), PROFILES, one_in
    )
