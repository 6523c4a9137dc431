"""Jobs that correct, archive, migrate and export the stored history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from annals.dimension import VALIDITY_COLUMNS
from annals.operators.reviews import find_reassigned_reviews
from annals.plans import maintenance
from annals.profiles import FOLDER_PROFILES, PROFILES
from annals.queries import inputs
from annals.queries.inputs import NEXT_RUN
from annals.sources.extracts import read_extract, write_extract
from annals.sources.tables import read_table
from annals.workspace import new_folder

_EXPORT_COLUMNS = (
    "user_id",
    "name",
    "member_since",
    "useful",
    "elite",
    "average_stars",
    *VALIDITY_COLUMNS,
)
_SKIPPED_RUN = date(2018, 3, 31)
_RUN_AFTER = date(2018, 4, 30)


def insert_late_snapshot(
    spark: SparkSession,
    data_dir: str,
    run_date: date = _SKIPPED_RUN,
    next_run: date = _RUN_AFTER,
) -> DataFrame:
    """Backfill the snapshot of a skipped run between existing runs in the history."""
    store = inputs.history_store(spark, data_dir)
    snapshot = inputs.read_late_snapshot(spark, data_dir, run_date)
    maintenance.insert_skipped_run(store, snapshot, PROFILES, run_date, next_run)
    return store.read()


def reviews_to_restamp(
    spark: SparkSession,
    data_dir: str,
    run_date: date = _SKIPPED_RUN,
    next_run: date = _RUN_AFTER,
) -> DataFrame:
    """Backfill a skipped run and return the reviews that now map to a different version."""
    corrected_history = insert_late_snapshot(spark, data_dir, run_date, next_run)
    history = inputs.read_history(spark, data_dir)
    reviews = inputs.read_reviews(spark, data_dir)
    return find_reassigned_reviews(reviews, history, corrected_history)


def restate_and_replay(
    spark: SparkSession, data_dir: str, run_date: date = NEXT_RUN
) -> DataFrame:
    """Apply pending snapshots, restate an incorrect past run, and return the changed rows."""
    store = inputs.history_store(spark, data_dir)
    snapshots = inputs.snapshots(spark, data_dir)
    maintenance.apply_pending_snapshots(store, snapshots, PROFILES)
    corrected_snapshot = inputs.read_late_snapshot(spark, data_dir, run_date)
    return maintenance.restate(store, snapshots, corrected_snapshot, PROFILES, run_date)


def rewind_history(
    spark: SparkSession, data_dir: str, run_date: date = date(2018, 5, 31)
) -> DataFrame:
    """Roll the history back to before a run, using only the history itself."""
    store = inputs.history_store(spark, data_dir)
    maintenance.undo_runs(store, run_date)
    return store.read()


def repair_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the history to at most one version per user per day, and quarantine dropped rows."""
    store = inputs.history_store(spark, data_dir)
    maintenance.repair_history(store, PROFILES)
    return store.read()


def erase_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete all versions of users who requested erasure, and write a receipt per request."""
    store = inputs.history_store(spark, data_dir)
    maintenance.erase_keys(
        store, read_table(spark, data_dir, "erasure_requests"), PROFILES
    )
    return store.read()


def archive_closed_versions(
    spark: SparkSession, data_dir: str, cut_off: date = date(2018, 1, 1)
) -> DataFrame:
    """Archive versions that expired before ``cut_off``, and read back the rows of both stores."""
    live_store = inputs.history_store(spark, data_dir)
    archive = inputs.new_store(spark, "archive")
    maintenance.archive_closed(live_store, archive, cut_off)
    return maintenance.with_archive(live_store, archive)


def folder_to_table_migration(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Migrate the ORC history to a catalog table with different column order, names and types."""
    source = inputs.folder_history_store(spark, data_dir)
    target = inputs.new_history_table(spark, table)
    maintenance.migrate(source, target, FOLDER_PROFILES, PROFILES)
    return target.read()


def history_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export eight history columns as CSV, and read the files back."""
    extract = inputs.read_history(spark, data_dir).select(*_EXPORT_COLUMNS)
    folder = new_folder(spark, "history_extract")
    write_extract(extract, folder)
    return read_extract(spark, folder, extract.schema)
