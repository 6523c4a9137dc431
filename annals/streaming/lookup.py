"""Enrich streaming reviews with a point-in-time lookup of the author's profile."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, when

from annals.functions.dates import is_open
from annals.functions.rows import all_not_null
from annals.operators.reviews import review_day
from annals.operators.skew import HotKeys, is_broadcastable
from annals.operators.temporal_joins import as_of_join
from annals.sources.store import Store
from annals.streaming.batches import (
    append_with_tiered_compaction,
    process_available_batches,
)


def process_review_stream(
    reviews: DataFrame, periods: DataFrame, output: Store
) -> None:
    """Run ``append_enriched_reviews`` on the reviews that arrived since the last call.

    ``periods`` holds the history's effective periods. Materialize it first; every batch reads it.
    """
    process_available_batches(
        reviews,
        lambda batch_df: append_enriched_reviews(batch_df, periods, output),
        output,
    )


def append_enriched_reviews(
    reviews: DataFrame, periods: DataFrame, output: Store
) -> None:
    """Append new reviews to the output, each with its ``status`` and matching profile version.

    Reviews are deduplicated against the output table, so duplicates are dropped however late they
    arrive, and replaying a batch after a restart is idempotent.
    """
    min_id, max_id, min_date, max_date = reviews.agg(
        F.min("review_id"), F.max("review_id"), F.min(review_day()), F.max(review_day())
    ).first()
    # Push the batch's ID and date ranges down to the scans to avoid shuffling unrelated rows.
    new_reviews_df = reviews.select("review_id", "user_id", "written_at").distinct()
    if output.current:
        existing_df = output.read().filter(col("review_id").between(min_id, max_id))
        existing_df = _prefilter_by_keys(
            existing_df.select("review_id"), reviews.select("review_id")
        )
        new_reviews_df = new_reviews_df.join(existing_df, "review_id", "left_anti")
    periods = periods.filter(
        (col("valid_from") <= max_date) & (col("valid_to") >= min_date)
    )
    periods = _prefilter_by_keys(periods, reviews.select("user_id"))

    status = (
        when(~all_not_null(["user_id", "written_at"]), "unusable")
        .when(~all_not_null(["eff_dt"]), "unmatched")
        .when(is_open(), "current")
        .otherwise("superseded")
    )
    hot_keys = HotKeys.of(reviews, ["user_id"])
    enriched_df = as_of_join(
        new_reviews_df, periods, ["user_id"], review_day(), hot_keys
    )
    version_columns = [
        column for column in enriched_df.columns if column not in new_reviews_df.columns
    ]
    result_df = enriched_df.select(
        "review_id", "user_id", status.alias("status"), *version_columns
    )
    append_with_tiered_compaction(output, result_df)


def _prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter a large table by a small key set with a broadcast semi join to reduce shuffling."""
    if is_broadcastable(keys_df) and not is_broadcastable(df):
        return df.join(broadcast(keys_df.distinct()), keys_df.columns, "left_semi")
    return df
