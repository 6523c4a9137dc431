"""Queries that replay recorded input through the streaming jobs.

The input is replayed in ``waves`` batches. After each batch, the job restarts from the state in its
folder and stops once it has processed all available data. Each query returns the final output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from annals.operators.timeline import effective_periods
from annals.profiles import FOLDER_PROFILES, PROFILES
from annals.queries import inputs
from annals.sources.deliveries import DeliveryFormat, Landing
from annals.sources.store import Store
from annals.streaming.batches import parquet_stream
from annals.streaming.deliveries import follow_deliveries
from annals.streaming.feed import CurrentTable, ExactHistory
from annals.streaming.lookup import process_review_stream
from annals.streaming.monitor import follow_daily_counts
from annals.streaming.replay import replay_rows_in_batches, replay_deliveries_in_batches
from annals.workspace import materialize, new_folder


def stream_snapshot_files(
    spark: SparkSession, data_dir: str, waves: int = 3
) -> DataFrame:
    """Watch a landing folder and run a monthly merge for each complete CSV delivery."""
    delivery_format = DeliveryFormat(FOLDER_PROFILES.snapshot_schema)
    landing = Landing(spark, new_folder(spark, "watched"), delivery_format)
    root = str(inputs.folder_history_store(spark, data_dir).root)
    for _ in replay_deliveries_in_batches(
        inputs.lines(spark, data_dir), landing, waves
    ):
        follow_deliveries(landing, Store(spark, root), FOLDER_PROFILES, force=True)
    return Store(spark, root).read()


def stream_changes_to_history(
    spark: SparkSession, data_dir: str, waves: int = 3
) -> DataFrame:
    """Maintain a history with exact change times, inserting late changes in event-time order."""

    def run_job(changes: DataFrame, store: Store) -> None:
        ExactHistory(store, PROFILES).follow(changes)

    store = _replay(inputs.changes(spark, data_dir), waves, run_job)
    return ExactHistory(store, PROFILES).read()


def stream_current_profiles(
    spark: SparkSession, data_dir: str, waves: int = 3
) -> DataFrame:
    """Keep a table of current profiles up to date with upserts and deletes."""

    def run_job(changes: DataFrame, store: Store) -> None:
        CurrentTable(store, PROFILES).follow(changes)

    store = _replay(inputs.changes(spark, data_dir), waves, run_job)
    return CurrentTable(store, PROFILES).read()


def stream_review_lookup(
    spark: SparkSession, data_dir: str, waves: int = 3
) -> DataFrame:
    """Enrich each incoming review with its author's profile version as of the review time."""
    history = inputs.read_history(spark, data_dir)
    periods = materialize(effective_periods(history, PROFILES, ["name"]), "periods")

    def run_job(reviews: DataFrame, store: Store) -> None:
        process_review_stream(reviews, periods, store)

    return _replay(inputs.read_reviews(spark, data_dir), waves, run_job).read()


def stream_daily_change_counts(
    spark: SparkSession, data_dir: str, waves: int = 3
) -> DataFrame:
    """Count inserts, updates, deletes and late arrivals per event date."""
    changes = inputs.changes(spark, data_dir).select(
        "change_id", "op", "changed_at", "received_at"
    )
    return _replay(changes, waves, follow_daily_counts).read()


def _replay(
    df: DataFrame, num_batches: int, run_job: Callable[[DataFrame, Store], None]
) -> Store:
    spark = df.sparkSession
    input_dir = new_folder(spark, "inbox")
    root = new_folder(spark, "streamed")
    for _ in replay_rows_in_batches(df, input_dir, num_batches):
        run_job(
            parquet_stream(spark, input_dir, df.schema), Store(spark, root, retain=2)
        )
    return Store(spark, root)
