"""Shared streaming helpers for size-limited micro-batches and incremental table writes."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, expr
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from annals.sources.store import Store
from annals.workspace import passing_tables

# Cap the batch size, and raise maxFileAge so files much older than the newest aren't skipped.
FILE_SOURCE_OPTIONS = {"maxBytesPerTrigger": str(64 * 2**30), "maxFileAge": "36500d"}


def parquet_stream(
    spark: SparkSession, folder: str, schema: StructType, **options: str
) -> DataFrame:
    """Read Parquet files from a folder and its subfolders as a stream."""
    reader = spark.readStream.schema(schema).options(**FILE_SOURCE_OPTIONS | options)
    return reader.parquet(folder, recursiveFileLookup=True)


def run_available_now(writer: DataStreamWriter, store: Store) -> None:
    """Process all available input, then stop. The checkpoint is kept under the store's root."""
    writer = writer.option("checkpointLocation", str(store.root / "checkpoint"))
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def process_available_batches(
    stream_df: DataFrame, batch_fn: Callable[[DataFrame], None], store: Store
) -> None:
    """Call ``batch_fn`` on each available micro-batch, deleting scratch tables after each one."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with passing_tables():
            batch_fn(batch_df)

    run_available_now(stream_df.writeStream.foreachBatch(process_batch), store)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears. Requires update mode.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle, so a heavily
    duplicated row doesn't cause skew. The timestamp is fixed per batch and stable across retries.
    """
    grouped = stream_df.withColumn("_time", current_timestamp()).groupBy(
        *stream_df.columns
    )
    return (
        grouped.agg(expr("min(_time) = max(_time) AS _new")).filter("_new").drop("_new")
    )


def append_increment(
    store: Store,
    increment_df: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    max_increments: int,
) -> None:
    """Append a batch's changes to a merge-on-read table whose rows are resolved by ``merge_fn``.

    Each batch writes only its own rows. Once ``max_increments`` increments have accumulated, the
    table is compacted to keep reads cheap.
    """
    if store.current and store.current.writes > max_increments:
        store.publish(merge_fn(store.read().unionByName(increment_df)), clustered=True)
    else:
        store.publish(increment_df, beside=store.current, clustered=True)


def append_with_tiered_compaction(store: Store, df: DataFrame, fan_in: int = 4) -> None:
    """Append immutable rows, compacting a tier into one folder when it reaches ``fan_in`` folders.

    The folder count and write amplification grow logarithmically with the number of batches.
    """
    state = store.current
    batch_count = int(state.marks.get("batches", 0)) + 1 if state else 1
    full_tiers = 0
    while batch_count % fan_in ** (full_tiers + 1) == 0:
        full_tiers += 1
    if num_to_compact := full_tiers * (fan_in - 1):
        df = store.read(
            replace(state, folders=state.folders[-num_to_compact:])
        ).unionByName(df)
        state = replace(state, folders=state.folders[:-num_to_compact])
    store.publish(df, beside=state, marks={"batches": str(batch_count)})
