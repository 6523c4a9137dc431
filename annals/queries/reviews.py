"""Queries that join reviews to their authors' profile history."""

from pyspark.sql import DataFrame, SparkSession

from annals.operators import reviews
from annals.queries import inputs


def reviews_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each review to its author's profile as of the review date."""
    reviews_df, history = _read_reviews_and_history(spark, data_dir)
    facts = reviews_df.select("review_id", "user_id", "written_at", "stars")
    profile_columns = ["review_count", "fans", "elite", "average_stars"]
    return reviews.with_author_profiles(facts, history, profile_columns).drop("exp_dt")


def placeholder_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return placeholder periods covering the reviews that have no matching profile version."""
    return reviews.placeholder_versions(*_read_reviews_and_history(spark, data_dir))


def ratings_as_was_as_is(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reviews by month and author fan band, both as-was (at review time) and as-is."""
    return reviews.monthly_ratings_by_fan_band(
        *_read_reviews_and_history(spark, data_dir)
    )


def reviews_per_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each user's reviews over the validity period of each profile version."""
    return reviews.reviews_per_version(*_read_reviews_and_history(spark, data_dir))


def rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a rating history with a composite key of user and business."""
    return reviews.rating_history(inputs.read_reviews(spark, data_dir))


def join_two_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each review's validity period by its author's profile versions."""
    return reviews.split_reviews_by_profile_period(
        *_read_reviews_and_history(spark, data_dir)
    )


def _read_reviews_and_history(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return inputs.read_reviews(spark, data_dir), inputs.read_history(spark, data_dir)
