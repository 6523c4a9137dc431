"""Initial loads, monthly runs, reruns and run sequences, each returning its published output.

Archived deliveries are read by column position regardless of headers, so runs use ``force=True``.
"""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, lit

from annals.functions.dates import is_open
from annals.operators.merge import with_extract_date
from annals.operators.snapshots import run_dates, snapshot_at
from annals.plans import file_runs, runs
from annals.plans.current_table import upsert_pending
from annals.profiles import FOLDER_PROFILES, PROFILES
from annals.queries import inputs
from annals.queries.inputs import LAST_STORED_RUN, NEXT_RUN, NEXT_TWO_RUNS
from annals.session import run_concurrently
from annals.sources.deliveries import DeliveryFormat
from annals.sources.store import Store
from annals.sources.tables import read_table

_FOLDER_FORMAT = DeliveryFormat(FOLDER_PROFILES.snapshot_schema)
_TABLE_FORMAT = DeliveryFormat(PROFILES.snapshot_schema, trim=False)


def first_run_to_folder(
    spark: SparkSession, data_dir: str, run_arg: str = "20180731"
) -> DataFrame:
    """Load one CSV delivery as a new ORC history folder in which every record is open."""
    landing = inputs.landing(spark, data_dir, _FOLDER_FORMAT, run_arg)
    store = inputs.new_store(spark, "folder_history")
    file_runs.first_run_from_files(landing, store, FOLDER_PROFILES, run_arg, force=True)
    return store.read()


def first_run_to_table(
    spark: SparkSession,
    data_dir: str,
    run_arg: str = "20180731",
    table: str | None = None,
) -> DataFrame:
    """Overwrite a catalog table with one CSV delivery, cast to the table's schema."""
    landing = inputs.landing(spark, data_dir, _TABLE_FORMAT, run_arg)
    store = inputs.new_history_table(spark, table)
    file_runs.first_run_from_files(landing, store, PROFILES, run_arg, force=True)
    return store.read()


def monthly_run_to_folder(
    spark: SparkSession, data_dir: str, run_arg: str = "20180831"
) -> DataFrame:
    """Merge a CSV delivery into the ORC history folder, comparing 15 columns."""
    landing, store = run_concurrently(
        spark,
        lambda: inputs.landing(spark, data_dir, _FOLDER_FORMAT, run_arg),
        lambda: inputs.folder_history_store(spark, data_dir),
    )
    file_runs.monthly_run_from_files(
        landing, store, FOLDER_PROFILES, run_arg, force=True
    )
    return store.read()


def monthly_run_to_table(
    spark: SparkSession,
    data_dir: str,
    run_arg: str = "20180831",
    table: str | None = None,
) -> DataFrame:
    """Merge a CSV delivery into a catalog table, comparing 17 columns."""
    store = inputs.new_history_table(spark, table)
    history = with_extract_date(read_table(spark, data_dir, "folder_history"), PROFILES)
    landing, _ = run_concurrently(
        spark,
        lambda: inputs.landing(spark, data_dir, _TABLE_FORMAT, run_arg),
        lambda: store.publish(history, LAST_STORED_RUN),
    )
    file_runs.monthly_run_from_files(landing, store, PROFILES, run_arg, force=True)
    return store.read()


def run_chain_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a history from scratch, publishing one run per CSV delivery."""
    landing = inputs.landing(spark, data_dir, DeliveryFormat(PROFILES.snapshot_schema))
    store = inputs.new_store(spark, "history", retain=2, partition_by="exp_dt")
    if not file_runs.run_pending_deliveries(landing, store, PROFILES, force=True):
        return spark.range(0).to(PROFILES.schema)
    return store.read()


def resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash with the second run staged but unpublished, then restart and catch up.

    The restarted job recovers its state from the store's folder alone.
    """
    snapshots = inputs.snapshots(spark, data_dir)
    store = inputs.history_store(spark, data_dir, partition_by="exp_dt")
    pending = runs.pending_run_dates(store, run_dates(snapshots))
    if len(pending) >= 2:
        runs.monthly_run(
            store, snapshot_at(snapshots, pending[0]), PROFILES, pending[0]
        )
        runs.stage_monthly_run(
            store, snapshot_at(snapshots, pending[1]), PROFILES, pending[1]
        )

    recovered_store = Store(spark, str(store.root))
    runs.catch_up(recovered_store, snapshots, PROFILES)
    return recovered_store.read()


def rerun_same_snapshot(
    spark: SparkSession, data_dir: str, run_date: date = NEXT_RUN
) -> DataFrame:
    """Submit the same run twice. Runs are idempotent, so the second publishes nothing."""
    store = inputs.history_store(spark, data_dir)
    snapshot = inputs.snapshot(spark, data_dir, run_date)
    runs.monthly_run(store, snapshot, PROFILES, run_date)
    runs.monthly_run(store, snapshot, PROFILES, run_date)
    return store.read()


def rerun_corrected_snapshot(
    spark: SparkSession, data_dir: str, run_date: date = NEXT_RUN
) -> DataFrame:
    """Publish a run, then rerun it with the corrected snapshot, fully replacing its changes."""
    store = inputs.history_store(spark, data_dir)
    runs.monthly_run(
        store, inputs.snapshot(spark, data_dir, run_date), PROFILES, run_date
    )
    runs.monthly_run(
        store, inputs.read_late_snapshot(spark, data_dir, run_date), PROFILES, run_date
    )
    return store.read()


def publish_and_roll_back(
    spark: SparkSession, data_dir: str, days: Sequence[date] = NEXT_TWO_RUNS
) -> DataFrame:
    """Publish the history and the given runs, roll back the last, and count rows per state."""
    store = inputs.new_store(spark, "history")
    store.publish(inputs.read_history(spark, data_dir), LAST_STORED_RUN)
    for run_date in days:
        runs.monthly_run(
            store, inputs.snapshot(spark, data_dir, run_date), PROFILES, run_date
        )
    store.roll_back()
    row_counts = (
        store.read(state).select(
            lit(state.run_date).alias("run_date"),
            count("*").alias("total_rows"),
            count_if(is_open()).alias("open_rows"),
            lit(state == store.current).alias("is_current"),
        )
        for state in store.states
    )
    return reduce(DataFrame.unionByName, row_counts)


def guarded_run_chain(
    spark: SparkSession, data_dir: str, max_missing_share: float = 0.1
) -> DataFrame:
    """Merge pending snapshots, rejecting any missing too many users, and return the decisions."""
    store = inputs.history_store(spark, data_dir, partition_by="exp_dt")
    runs.catch_up(store, inputs.snapshots(spark, data_dir), PROFILES, max_missing_share)
    return runs.read_decisions(store)


def monthly_run_partitioned(
    spark: SparkSession, data_dir: str, days: Sequence[date] = NEXT_TWO_RUNS
) -> DataFrame:
    """Merge into a history partitioned by expiry date, without rewriting closed versions."""
    store = inputs.new_store(spark, "history", partition_by="exp_dt")
    store.publish(inputs.read_history(spark, data_dir), LAST_STORED_RUN)
    for run_date in days:
        runs.monthly_run(
            store, inputs.snapshot(spark, data_dir, run_date), PROFILES, run_date
        )
    return store.read()


def current_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every snapshot into a table with one row per user, soft-deleting missing users."""
    store = inputs.new_store(spark, "current_users", retain=2)
    upsert_pending(store, inputs.snapshots(spark, data_dir), PROFILES)
    return store.read()
