"""Load the tables in a data folder as job inputs: snapshots, stores and landing folders."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from annals.functions.dates import parse_run_date
from annals.operators.snapshots import snapshot_at
from annals.profiles import PROFILES
from annals.sources.catalog import CatalogStore
from annals.sources.deliveries import DeliveryFormat, Landing
from annals.sources.files import unique_name
from annals.sources.line_archive import restore_files
from annals.sources.store import Store
from annals.sources.tables import read_table, table_path
from annals.workspace import new_folder

# The last run included in the stored histories, and the next two runs.
LAST_STORED_RUN = date(2018, 7, 31)
NEXT_RUN = date(2018, 8, 31)
NEXT_TWO_RUNS = (NEXT_RUN, date(2018, 9, 30))


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored profile history."""
    return read_table(spark, data_dir, "user_history")


def snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of monthly snapshots."""
    return read_table(spark, data_dir, "user_snapshots")


def snapshot(spark: SparkSession, data_dir: str, run_date: date) -> DataFrame:
    """Read the monthly snapshot for a run date."""
    return snapshot_at(snapshots(spark, data_dir), run_date)


def read_late_snapshot(spark: SparkSession, data_dir: str, run_date: date) -> DataFrame:
    """Read the late-arriving snapshot for a run date: a resend or a backfill of a skipped run."""
    return snapshot_at(read_table(spark, data_dir, "late_snapshots"), run_date)


def changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the profile change feed."""
    return read_table(spark, data_dir, "profile_changes")


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the user reviews."""
    return read_table(spark, data_dir, "reviews")


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of delivered CSV files, with one row per line."""
    return read_table(spark, data_dir, "snapshot_lines")


def new_store(spark: SparkSession, purpose: str, **options) -> Store:
    """Create an empty store in a new working folder, with the given ``Store`` options."""
    return Store(spark, new_folder(spark, purpose), **options)


def new_history_table(spark: SparkSession, name: str | None) -> CatalogStore:
    """Create a history table in the catalog, generating a unique name if none is given.

    It is partitioned by ``exp_dt`` unless ``name`` is an existing table, which stays unpartitioned.
    """
    catalog = spark.catalog
    table_exists = (
        name
        and catalog.tableExists(name)
        and catalog.getTable(name).tableType != "VIEW"
    )
    name = name or unique_name("user_history")
    partition_column = None if table_exists else "exp_dt"
    table = CatalogStore(
        spark, name, new_folder(spark, "table"), partition_by=partition_column
    )
    table.create(PROFILES.schema)
    return table


def history_store(spark: SparkSession, data_dir: str, **options) -> Store:
    """Create a store whose initial state references the stored profile history in place."""
    store = new_store(spark, "history", **options)
    store.adopt(
        table_path(data_dir, "user_history"),
        LAST_STORED_RUN,
        "parquet",
        PROFILES.schema,
    )
    return store


def folder_history_store(spark: SparkSession, data_dir: str) -> Store:
    """Create a store with the sister site's history as ORC, partitioned by expiry date."""
    store = new_store(spark, "folder_history", partition_by="exp_dt")
    store.publish(read_table(spark, data_dir, "folder_history"), LAST_STORED_RUN)
    return store


def landing(
    spark: SparkSession,
    data_dir: str,
    delivery_format: DeliveryFormat,
    run_arg: str | None = None,
) -> Landing:
    """Restore the archived CSV files to a new landing folder, optionally for one run date only."""
    archived_lines = lines(spark, data_dir)
    if run_arg is not None:
        file_prefix = f"user_{parse_run_date(run_arg):%Y%m%d}"
        archived_lines = archived_lines.filter(col("file_name").startswith(file_prefix))
    landing_folder = Landing(spark, new_folder(spark, "landing"), delivery_format)
    restore_files(archived_lines, landing_folder)
    return landing_folder
