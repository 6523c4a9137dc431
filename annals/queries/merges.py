"""Queries for the monthly SCD Type 2 merge, its individual branches and its variants."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from annals.operators import preview
from annals.operators.legacy import legacy_differences, legacy_merge
from annals.operators.merge import merge_snapshot
from annals.plans import runs
from annals.profiles import PROFILES
from annals.queries import inputs
from annals.queries.inputs import NEXT_RUN


def monthly_merge(
    spark: SparkSession, data_dir: str, run_date: date = NEXT_RUN
) -> DataFrame:
    """Return the full history that the next run would produce, without publishing it."""
    return merge_snapshot(
        *_read_history_and_snapshot(spark, data_dir, run_date), PROFILES, run_date
    )


def unchanged_versions(
    spark: SparkSession, data_dir: str, run_date: date = NEXT_RUN
) -> DataFrame:
    """Return the open versions that a run leaves unchanged."""
    return preview.unchanged_versions(
        *_read_history_and_snapshot(spark, data_dir, run_date), PROFILES, run_date
    )


def opened_versions(
    spark: SparkSession, data_dir: str, run_date: date = NEXT_RUN
) -> DataFrame:
    """Return the versions that a run opens for new, returning and changed users."""
    return preview.opened_versions(
        *_read_history_and_snapshot(spark, data_dir, run_date), PROFILES, run_date
    )


def closed_now_versions(
    spark: SparkSession, data_dir: str, run_date: date = NEXT_RUN
) -> DataFrame:
    """Return the versions that a run closes for changed or missing users."""
    return preview.closed_versions(
        *_read_history_and_snapshot(spark, data_dir, run_date), PROFILES, run_date
    )


def strict_compare_losses(
    spark: SparkSession, data_dir: str, run_date: date = NEXT_RUN
) -> DataFrame:
    """Return the open versions that a merge without null-safe comparison would silently drop."""
    return preview.null_unsafe_comparison_losses(
        *_read_history_and_snapshot(spark, data_dir, run_date), PROFILES, run_date
    )


def stale_untracked_values(
    spark: SparkSession, data_dir: str, run_date: date = NEXT_RUN
) -> DataFrame:
    """Return the untracked values that remain stale because no tracked column changed."""
    return preview.stale_untracked_values(
        *_read_history_and_snapshot(spark, data_dir, run_date), PROFILES, run_date
    )


def monthly_merge_legacy_rules(
    spark: SparkSession, data_dir: str, run_date: date = NEXT_RUN
) -> DataFrame:
    """Run the legacy four-branch merge, reproducing its known bugs.

    The inputs are registered as the temp views ``legacy_history`` and ``legacy_snapshot``, which
    remain available for debugging differences with SQL.
    """
    view_names = ("legacy_history", "legacy_snapshot")
    for name, df in zip(
        view_names, _read_history_and_snapshot(spark, data_dir, run_date)
    ):
        df.createOrReplaceTempView(name)
    return legacy_merge(
        *map(spark.table, view_names), PROFILES, run_date, also_closing=["name"]
    )


def legacy_merge_differences(
    spark: SparkSession, data_dir: str, run_date: date = NEXT_RUN
) -> DataFrame:
    """Return the rows added or removed by switching from the legacy to the null-safe merge."""
    merge_inputs = _read_history_and_snapshot(spark, data_dir, run_date)
    return legacy_differences(*merge_inputs, PROFILES, run_date, also_closing=["name"])


def upsert_partial_snapshot(
    spark: SparkSession, data_dir: str, run_date: date = date(2018, 11, 30)
) -> DataFrame:
    """Upsert a partial snapshot without closing the versions of missing users."""
    store = inputs.history_store(spark, data_dir)
    snapshot = inputs.snapshot(spark, data_dir, run_date)
    runs.monthly_run(store, snapshot, PROFILES, run_date, close_missing=False)
    return store.read()


def merge_with_overwritten_columns(
    spark: SparkSession, data_dir: str, run_date: date = NEXT_RUN
) -> DataFrame:
    """Merge a snapshot and overwrite untracked columns in all of a user's versions (SCD Type 1)."""
    store = inputs.history_store(spark, data_dir)
    runs.overwriting_run(
        store, inputs.snapshot(spark, data_dir, run_date), PROFILES, run_date
    )
    return store.read()


def _read_history_and_snapshot(
    spark: SparkSession, data_dir: str, run_date: date
) -> tuple[DataFrame, DataFrame]:
    return inputs.read_history(spark, data_dir), inputs.snapshot(
        spark, data_dir, run_date
    )
