"""Daily volume and late-arrival metrics for a streaming change feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annals.session import preferring
from annals.sources.store import Store
from annals.streaming.batches import run_available_now, deduplicate_stream

_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Metadata key for the ID of the last batch included in the published totals.
_LAST_BATCH = "last_batch"

_COUNT_CONDITIONS = {
    "total_changes": "true",
    "inserts": "op = 'I'",
    "updates": "op = 'U'",
    "deletes": "op = 'D'",
    "late_changes": "late",
}


def follow_daily_counts(
    changes: DataFrame, store: Store, late_after_hours: int = 24
) -> None:
    """Maintain a table of daily change counts by operation, plus a count of late arrivals.

    Duplicates can arrive at any time, so the state store retains every change. State is evenly
    hash-partitioned and stored in RocksDB, and each batch checkpoints only its own updates.
    """
    late_expr = f"received_at > changed_at + INTERVAL {late_after_hours} HOURS AS late"
    projected_df = changes.selectExpr(
        "change_id", "op", "date(changed_at) AS change_day", late_expr
    )
    writer = deduplicate_stream(projected_df).writeStream.outputMode("update")
    with preferring(changes.sparkSession, _ROCKSDB_STATE_CONFIG):
        run_available_now(
            writer.foreachBatch(
                lambda batch_df, batch_id: _update_totals(
                    batch_df, str(batch_id), store
                )
            ),
            store,
        )


def _update_totals(new_changes: DataFrame, batch_id: str, store: Store) -> None:
    if store.current and store.current.marks.get(_LAST_BATCH) == batch_id:
        # This batch was published before a restart. Consume it anyway to update the state store.
        new_changes.count()
        return
    indicator_exprs = (
        f"bigint({condition}) AS {name}"
        for name, condition in _COUNT_CONDITIONS.items()
    )
    counts_df = new_changes.selectExpr("change_day", *indicator_exprs)
    if store.current:
        counts_df = counts_df.unionByName(store.read())
    totals_df = counts_df.groupBy("change_day").agg(
        *(F.sum(name).alias(name) for name in _COUNT_CONDITIONS)
    )
    # One row per day fits in a single file. The result is repartitioned because coalesce would
    # make a single task build the hash table for every shuffle partition.
    store.publish(totals_df, files=1, marks={_LAST_BATCH: batch_id})
