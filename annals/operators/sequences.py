"""Skew-safe ``lag`` and ``lead`` for keys with too many rows for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    last,
    max_by,
    min_by,
    spark_partition_id,
    when,
)

from annals.functions.rows import as_struct
from annals.workspace import materialize

SLICE_COLUMN = "_slice"


def assign_range_slices(
    df: DataFrame, keys: Sequence[str], order_columns: Sequence[str]
) -> DataFrame:
    """Range-partition rows by key and order columns into slices of roughly equal size.

    Range boundaries come from sampling, so the result is materialized to keep slice IDs stable.
    """
    partitioned = df.repartitionByRange(*keys, *order_columns)
    return materialize(
        partitioned.withColumn(SLICE_COLUMN, spark_partition_id()), "slices"
    )


def with_neighbour(
    df: DataFrame,
    keys: Sequence[str],
    order_columns: Sequence[str],
    output_column: str,
    value: Column,
    *,
    following: bool = False,
) -> DataFrame:
    """Add the previous non-null ``value`` within each key, or the next if ``following`` is set.

    ``order_columns`` must be unique within a key. Output of ``assign_range_slices`` is windowed per
    slice, and one value is propagated across each slice boundary. There are no more boundaries
    than shuffle partitions, so these values are broadcast.
    """
    sort_direction = desc if following else asc

    def get_nearest_non_null(
        column: Column, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(
            *map(sort_direction, order_by)
        )
        return last(column, True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    if SLICE_COLUMN not in df.columns:
        return df.withColumn(
            output_column, get_nearest_non_null(value, keys, order_columns)
        )

    slice_keys = [*keys, SLICE_COLUMN]
    boundary_agg = min_by if following else max_by
    boundary_values = (
        df.groupBy(*slice_keys)
        .agg(
            boundary_agg(
                value, when(value.isNotNull(), as_struct(order_columns))
            ).alias("_edge")
        )
        .select(
            *slice_keys,
            get_nearest_non_null(col("_edge"), keys, [SLICE_COLUMN]).alias("_carried"),
        )
        .filter("_carried IS NOT NULL")
    )
    return (
        df.repartition(*slice_keys)
        .withColumn(
            output_column, get_nearest_non_null(value, slice_keys, order_columns)
        )
        .join(broadcast(boundary_values), slice_keys, "left")
        .select(*df.columns, coalesce(output_column, "_carried").alias(output_column))
    )
