"""Reshape a history by adding previous and current values, bucketizing or downsampling.

All operators start from the version in effect on each day, so they tolerate inconsistent histories.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lag, last, when

from annals.dimension import VALIDITY_COLUMNS, Dimension
from annals.functions.dates import is_open
from annals.functions.rows import all_not_null, as_struct, null_safe_equals
from annals.operators.snapshots import backfill
from annals.operators.timeline import (
    as_of,
    version_window,
    effective_periods,
    with_previous_version,
)
from annals.workspace import materialize


def with_previous_and_current(
    history: DataFrame, dimension: Dimension, columns: Sequence[str]
) -> DataFrame:
    """Return each version with its own, ``previous_*`` and ``current_*`` values (SCD Type 6).

    The previous value is the one before the column last changed, and the current value comes from
    the key's open version. Facts can then be grouped by as-was or as-is values with a single join.
    """
    ordered_window = version_window(dimension.keys)
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    current_values = last(when(is_open(), as_struct(columns)), ignorenulls=True).over(
        full_window
    )

    def build_value_columns(column: str) -> list[Column]:
        previous_if_changed = when(
            all_not_null(["before"]) & ~null_safe_equals("before", [column]),
            col("before"),
        )
        return [
            col(column),
            last(previous_if_changed, ignorenulls=True)
            .over(running_window)[column]
            .alias(f"previous_{column}"),
            current_values[column].alias(f"current_{column}"),
        ]

    value_columns = [expr for column in columns for expr in build_value_columns(column)]
    versions = with_previous_version(history, dimension, columns)
    return versions.select(*dimension.keys, *VALIDITY_COLUMNS, *value_columns)


def bucketize_history(
    history: DataFrame, dimension: Dimension, boundaries: Mapping[str, Sequence[int]]
) -> DataFrame:
    """Replace values with buckets, so the history changes only when a value crosses a boundary.

    For each column in ``boundaries``, ``<column>_from`` is the bucket's inclusive lower bound.
    It is null for nulls and for values below all boundaries. Gaps are preserved, and versions
    never overlap.
    """
    keys = dimension.keys
    buckets = {
        f"{column}_from": coalesce(
            *(
                when(col(column) >= bound, bound)
                for bound in sorted(boundaries[column], reverse=True)
            )
        )
        for column in boundaries
    }
    ordered_window = Window.partitionBy(*keys).orderBy("valid_from")
    extends_previous = null_safe_equals("before", buckets) & F.expr(
        "valid_from = date_add(before.valid_to, 1)"
    )
    return (
        effective_periods(history, dimension, list(boundaries))
        .withColumns(buckets)
        .withColumn(
            "before", lag(as_struct(["valid_to", *buckets])).over(ordered_window)
        )
        .withColumn("_stretch", count_if(~extends_previous).over(ordered_window))
        .groupBy(*keys, *buckets, "_stretch")
        .agg(F.min("valid_from").alias("eff_dt"), F.max("valid_to").alias("exp_dt"))
        .drop("_stretch")
    )


def downsample_history(
    history: DataFrame, dimension: Dimension, dates: Sequence[date]
) -> DataFrame:
    """Rebuild the history as if runs had occurred only on the given dates."""
    run_dates = sorted(set(dates))
    snapshots = as_of(history, dimension, run_dates).withColumnRenamed(
        "as_of", "run_date"
    )
    return backfill(
        materialize(snapshots.drop(*VALIDITY_COLUMNS), "states"), dimension, run_dates
    )
