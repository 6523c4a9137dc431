"""A current-state (SCD1) table with one row per key, where each snapshot overwrites prior values."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from annals.dimension import Dimension
from annals.functions.rows import all_not_null, as_struct
from annals.operators.merge import with_extract_date
from annals.operators.snapshots import run_dates, snapshot_at
from annals.plans.runs import pending_run_dates
from annals.sources.store import Store


def upsert(
    target_df: DataFrame | None,
    snapshot: DataFrame,
    dimension: Dimension,
    run_date: date | None,
) -> DataFrame:
    """Upsert a snapshot in a single aggregation. It must be newer than all rows in the target.

    The result has the entity's columns plus ``first_seen``, ``last_seen``, ``snapshots_seen`` and
    ``is_deleted``, a soft-delete flag for keys that are absent from this snapshot.
    """
    snapshot_date = lit(run_date).cast("date")
    df = (
        with_extract_date(snapshot, dimension)
        .filter(all_not_null(dimension.keys))
        .withColumns(
            {
                "first_seen": snapshot_date,
                "last_seen": snapshot_date,
                "snapshots_seen": lit(0),
            }
        )
    )
    if target_df is not None:
        df = df.unionByName(target_df, allowMissingColumns=True)
    is_in_snapshot = col("last_seen") == snapshot_date
    return (
        df.groupBy(*dimension.keys)
        .agg(
            F.max(as_struct(["last_seen", *dimension.snapshot_precedence])).alias(
                "_latest"
            ),
            F.min("first_seen").alias("first_seen"),
            F.max("snapshots_seen").alias("_seen_before"),
        )
        .select("*", "_latest.*")
        .select(
            *dimension.columns,
            "first_seen",
            "last_seen",
            (col("_seen_before") + is_in_snapshot.cast("int")).alias("snapshots_seen"),
            (~is_in_snapshot).alias("is_deleted"),
        )
    )


def upsert_pending(store: Store, snapshots: DataFrame, dimension: Dimension) -> None:
    """Upsert and publish each pending snapshot. If there are none, a new store gets an empty table."""
    for run_date in pending_run_dates(store, run_dates(snapshots)):
        target_df = store.read() if store.current else None
        upserted_df = upsert(
            target_df, snapshot_at(snapshots, run_date), dimension, run_date
        )
        store.publish(upserted_df, run_date)
    if store.current is None:
        store.publish(upsert(None, snapshots, dimension, None))
