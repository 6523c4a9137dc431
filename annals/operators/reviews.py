"""Join review facts to the profile history of their authors.

Reviews have ``review_id``, ``user_id``, ``business_id``, ``stars`` and ``written_at``. Rows with
the same ``review_id`` are duplicates and count once. Summary reports pre-aggregate by author and
day, which reduces even the most active author to one row per day.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc_nulls_last, expr, lag, trunc, when
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructType

from annals.dimension import VALIDITY_COLUMNS, Dimension
from annals.functions.dates import OPEN_END
from annals.functions.rows import all_not_null
from annals.operators.feed import build_daily_history
from annals.operators.skew import HotKeys, repartition_unless_skewed
from annals.operators.temporal_joins import as_of_join, overlap_join
from annals.operators.timeline import (
    distinct_intervals,
    effective_periods,
    deduplicate_versions,
    filter_valid_versions,
)
from annals.profiles import PROFILES
from annals.workspace import materialize

_AUTHOR_KEYS = PROFILES.keys

RATINGS = Dimension(
    schema=StructType()
    .add("user_id", StringType())
    .add("business_id", LongType())
    .add("eff_dt", DateType())
    .add("exp_dt", DateType())
    .add("stars", IntegerType())
    .add("review_id", LongType()),
    keys=("user_id", "business_id"),
    tracked=("stars",),
)


def review_day() -> Column:
    """Return the date on which the review was written."""
    return col("written_at").cast("date")


def with_author_profiles(
    reviews: DataFrame, history: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Deduplicate reviews and join each to its author's profile as of the review date.

    Adds the validity dates and ``columns`` of the matching version.
    """
    periods = effective_periods(history, PROFILES, columns)
    hot_keys = HotKeys.of(reviews, _AUTHOR_KEYS)
    return as_of_join(reviews.distinct(), periods, _AUTHOR_KEYS, review_day(), hot_keys)


def find_reassigned_reviews(
    reviews: DataFrame, old_history: DataFrame, new_history: DataFrame
) -> DataFrame:
    """Return the reviews that map to a different version after a history correction.

    Versions are identified by start date: ``old_eff_dt`` and ``new_eff_dt``, null if none matches.
    """
    hot_keys = HotKeys.of(reviews, _AUTHOR_KEYS)
    enriched = reviews.select("review_id", "user_id", "written_at").distinct()
    for column_name, history in (
        ("old_eff_dt", old_history),
        ("new_eff_dt", new_history),
    ):
        periods = effective_periods(history, PROFILES, []).withColumnRenamed(
            "eff_dt", column_name
        )
        enriched = as_of_join(
            enriched, periods.drop("exp_dt"), _AUTHOR_KEYS, review_day(), hot_keys
        )
    return enriched.filter("old_eff_dt IS DISTINCT FROM new_eff_dt")


def placeholder_versions(reviews: DataFrame, history: DataFrame) -> DataFrame:
    """Return a placeholder period spanning the unmatched reviews per author and coverage gap."""
    daily_counts = _daily_sums(reviews.filter(all_not_null(_AUTHOR_KEYS))).select(
        "user_id", "day", "reviews"
    )
    version_starts = deduplicate_versions(history, PROFILES).withColumnRenamed(
        "eff_dt", "day"
    )
    ordered_window = Window.partitionBy("user_id").orderBy(
        "day", desc_nulls_last("exp_dt")
    )
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    reason = expr("""CASE
            WHEN _last_covered IS NULL THEN 'unknown_user'
            WHEN _covered_to IS NULL THEN 'before_first'
            WHEN _covered_to = _last_covered THEN 'after_last'
            ELSE 'in_gap'
        END""")
    return (
        daily_counts.unionByName(version_starts, allowMissingColumns=True)
        .select(
            "*",
            F.max("exp_dt").over(running_window).alias("_covered_to"),
            F.max("exp_dt").over(full_window).alias("_last_covered"),
        )
        .filter("reviews IS NOT NULL AND (day <= _covered_to) IS NOT TRUE")
        .groupBy("user_id", "_covered_to", "_last_covered")
        .agg(
            F.min("day").alias("eff_dt"),
            F.max("day").alias("exp_dt"),
            F.sum("reviews").alias("uncovered_reviews"),
        )
        .select(
            "user_id", *VALIDITY_COLUMNS, "uncovered_reviews", reason.alias("reason")
        )
    )


def monthly_ratings_by_fan_band(reviews: DataFrame, history: DataFrame) -> DataFrame:
    """Aggregate ratings by month and author fan band, at review time ('as_was') and now ('as_is')."""
    daily_totals = _daily_sums(reviews).selectExpr(
        "*", "explode(array('as_was', 'as_is')) AS basis"
    )
    lookup_date = when(col("basis") == "as_was", col("day")).otherwise(OPEN_END)
    periods = effective_periods(history, PROFILES, ["fans"]).drop(*VALIDITY_COLUMNS)
    fan_band = expr("""CASE
            WHEN fans IS NULL THEN 'unknown'
            WHEN fans < 1 THEN 'none'
            WHEN fans < 10 THEN 'some'
            ELSE 'many'
        END""")
    return (
        as_of_join(
            daily_totals, periods, _AUTHOR_KEYS, lookup_date, hot=HotKeys(_AUTHOR_KEYS)
        )
        .groupBy(
            "basis",
            trunc("day", "month").alias("review_month"),
            fan_band.alias("fan_band"),
        )
        .agg(F.sum("reviews").alias("review_total"), _mean_stars())
    )


def reviews_per_version(reviews: DataFrame, history: DataFrame) -> DataFrame:
    """Compute review count, distinct businesses and mean stars per author and validity interval.

    A business is counted only on its first review day in an interval, meaning that any previous
    review of it predates the interval. Tracking the previous review day allows pre-aggregation
    before the join while still producing a distinct count after it.
    """
    rating_keys = ["user_id", "business_id"]
    previous_day = lag("day").over(Window.partitionBy(*rating_keys).orderBy("day"))
    daily_totals = (
        _daily_sums(
            reviews.filter(all_not_null(_AUTHOR_KEYS)),
            rating_keys,
            shuffle_by=rating_keys,
        )
        .withColumn("_previous_day", previous_day)
        .groupBy("user_id", "day", "_previous_day")
        .agg(
            count("business_id").alias("businesses"),
            *(F.sum(c).alias(c) for c in ("reviews", "rated", "star_sum")),
        )
    )
    intervals = distinct_intervals(history, PROFILES)
    hot_keys = HotKeys.of(reviews.filter(all_not_null(_AUTHOR_KEYS)), _AUTHOR_KEYS)
    matched = overlap_join(
        daily_totals,
        intervals,
        _AUTHOR_KEYS,
        ("day", "day"),
        VALIDITY_COLUMNS,
        hot_keys,
    )
    return (
        matched.unionByName(intervals, allowMissingColumns=True)
        .groupBy("user_id", *VALIDITY_COLUMNS)
        .agg(
            expr("coalesce(sum(reviews), 0) AS review_total"),
            expr(
                "coalesce(sum(IF(_previous_day >= eff_dt, 0, businesses)), 0) AS businesses"
            ),
            _mean_stars(),
        )
    )


def rating_history(
    reviews: DataFrame, tracked_columns: Sequence[str] = RATINGS.tracked
) -> DataFrame:
    """Build the rating history per user and business, using reviews as the change feed."""
    changes = reviews.filter(all_not_null(["written_at"])).selectExpr(
        "*", "review_id AS change_id", "written_at AS changed_at", "'U' AS op"
    )
    return build_daily_history(changes, RATINGS.tracking(tracked_columns))


def split_reviews_by_profile_period(
    reviews: DataFrame, history: DataFrame
) -> DataFrame:
    """Split each review's validity interval by its author's profile periods."""
    review_validity_columns = ("_stands_from", "_stands_to")
    review_intervals = rating_history(reviews, ["review_id"]).withColumnsRenamed(
        dict(zip(VALIDITY_COLUMNS, review_validity_columns))
    )
    by_interval = filter_valid_versions(history, PROFILES).groupBy(
        "user_id", *VALIDITY_COLUMNS
    )
    periods = materialize(by_interval.agg(F.max("fans").alias("fans")), "intervals")
    hot_keys = HotKeys.of(reviews.filter(all_not_null(_AUTHOR_KEYS)), _AUTHOR_KEYS)
    return overlap_join(
        review_intervals,
        periods,
        _AUTHOR_KEYS,
        review_validity_columns,
        VALIDITY_COLUMNS,
        hot_keys,
    ).selectExpr(
        "review_id",
        *VALIDITY_COLUMNS,
        "user_id",
        "business_id",
        "stars",
        "fans",
        "greatest(_stands_from, eff_dt) AS valid_from",
        "least(_stands_to, exp_dt) AS valid_to",
    )


def _daily_sums(
    reviews: DataFrame,
    keys: Sequence[str] = _AUTHOR_KEYS,
    shuffle_by: Sequence[str] = (*_AUTHOR_KEYS, "day"),
) -> DataFrame:
    """Aggregate distinct reviews per key and ``day`` into ``reviews``, ``rated`` and ``star_sum``."""
    dated_reviews = reviews.filter(all_not_null(["written_at"])).withColumn(
        "day", review_day()
    )
    return (
        repartition_unless_skewed(
            dated_reviews.select(*keys, "day", "review_id", "stars"), shuffle_by
        )
        .distinct()
        .groupBy(*keys, "day")
        .agg(
            count("*").alias("reviews"),
            count("stars").alias("rated"),
            F.sum("stars").alias("star_sum"),
        )
    )


def _mean_stars() -> Column:
    return expr("try_divide(sum(star_sum), sum(rated)) AS mean_stars")
