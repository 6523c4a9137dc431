"""Queries over the history: point-in-time profiles, surrogate keys and trends over time."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from annals.functions.dates import quarter_ends
from annals.operators import identity, reshaping, timeline, trends
from annals.profiles import COUNTERS, PROFILES
from annals.queries import inputs
from annals.queries.inputs import LAST_STORED_RUN
from annals.sources.tables import read_table


def current_profiles(
    spark: SparkSession, data_dir: str, view: str = "current_profiles"
) -> DataFrame:
    """Return each active user's current profile and register the result as a temp view."""
    timeline.current(
        inputs.read_history(spark, data_dir), PROFILES
    ).createOrReplaceTempView(view)
    return spark.table(view)


def profiles_as_of(
    spark: SparkSession,
    data_dir: str,
    days: Sequence[date] = (date(2017, 12, 31), date(2018, 3, 15), date(2018, 6, 29)),
) -> DataFrame:
    """Return all profiles as of the given dates."""
    return timeline.as_of(inputs.read_history(spark, data_dir), PROFILES, days).drop(
        "proc_dt"
    )


def narrow_tracked_columns(
    spark: SparkSession,
    data_dir: str,
    tracked: Sequence[str] = ("review_count", "average_stars"),
) -> DataFrame:
    """Reduce the history to fewer tracked columns, merging contiguous versions that now match."""
    return timeline.merge_contiguous_versions(
        inputs.read_history(spark, data_dir), PROFILES, tracked
    )


def versions_with_current_values(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ("fans", "average_stars"),
) -> DataFrame:
    """Return each version with the previous and current values of the given columns."""
    return reshaping.with_previous_and_current(
        inputs.read_history(spark, data_dir), PROFILES, columns
    )


def activity_band_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket fast-changing counters by order of magnitude to build a slowly changing history."""
    bucket_edges = dict.fromkeys(
        ("review_count", "useful", "fans"), (0, 1, 10, 100, 1000)
    )
    return reshaping.bucketize_history(
        inputs.read_history(spark, data_dir), PROFILES, bucket_edges
    )


def quarterly_history(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2017, 1, 1),
    last: date = LAST_STORED_RUN,
) -> DataFrame:
    """Downsample the history to quarter-end states for long-term retention."""
    days = quarter_ends(first, last)
    return reshaping.downsample_history(
        inputs.read_history(spark, data_dir), PROFILES, days
    )


def assign_version_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a surrogate key, a sequence number and a current flag to each version."""
    return identity.with_version_keys(inputs.read_history(spark, data_dir), PROFILES)


def linked_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign one durable key to each owner's accounts, following links transitively."""
    history = inputs.read_history(spark, data_dir)
    links = read_table(spark, data_dir, "account_links")
    return identity.resolve_account_groups(history, links, "user_id", "other_user_id")


def daily_population(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2017, 1, 31),
    last: date = LAST_STORED_RUN,
) -> DataFrame:
    """Return a daily time series of active users and their total reviews and fans."""
    metrics = {"total_reviews": "review_count", "total_fans": "fans"}
    return trends.daily_totals(
        inputs.read_history(spark, data_dir), PROFILES, first, last, metrics
    )


def changes_between_dates(
    spark: SparkSession,
    data_dir: str,
    earlier: date = date(2017, 7, 31),
    later: date = LAST_STORED_RUN,
) -> DataFrame:
    """Compute each user's net change between two dates."""
    metrics = {
        "review_change": "review_count",
        "useful_change": "useful",
        "fans_change": "fans",
    }
    return trends.net_changes(
        inputs.read_history(spark, data_dir), PROFILES, earlier, later, metrics
    )


def version_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each version with the previous one, reporting changes and any counter decrease."""
    return trends.version_deltas(
        inputs.read_history(spark, data_dir), PROFILES, COUNTERS
    ).selectExpr(
        "user_id",
        "eff_dt",
        "average_stars",
        "before.eff_dt AS previous_eff_dt",
        "before.average_stars AS previous_stars",
        "bigint(review_count) - before.review_count AS review_change",
        "changed_columns",
        "counter_fell",
    )


def column_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each tracked column changed, and how often it was the only one to change."""
    return trends.column_volatility(inputs.read_history(spark, data_dir), PROFILES)


def run_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users added, changed and closed by each past run."""
    return trends.run_movements(inputs.read_history(spark, data_dir), PROFILES)


def top_gainers(spark: SparkSession, data_dir: str, places: int = 10) -> DataFrame:
    """Return the users with the largest increase in useful votes in each run."""
    return trends.top_gainers(
        inputs.read_history(spark, data_dir), PROFILES, "useful", places
    )


def time_weighted_averages(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2017, 8, 1),
    last: date = LAST_STORED_RUN,
) -> DataFrame:
    """Average each user's rating and fans over a period, weighted by days of validity."""
    metrics = {"mean_stars": "average_stars", "mean_fans": "fans"}
    return trends.time_weighted_means(
        inputs.read_history(spark, data_dir), PROFILES, first, last, metrics
    )


def cohort_retention(
    spark: SparkSession, data_dir: str, last: date = LAST_STORED_RUN
) -> DataFrame:
    """Compute the retention of each monthly user cohort at every subsequent month end."""
    return trends.cohort_retention(inputs.read_history(spark, data_dir), PROFILES, last)
