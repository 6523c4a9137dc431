"""Resolve the effective version per key and date in a possibly inconsistent SCD2 history.

When several versions cover a date, precedence goes to the latest start date, then the latest end
date, then the greatest values. Only one version per key and start date can therefore be effective.
Deduplicating to that version first bounds every window partition by the number of calendar days,
regardless of how many rows a key has.
"""

import operator
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    concat,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    element_at,
    explode,
    expr,
    inline,
    lag,
    lead,
    least,
    lit,
    reverse,
    struct,
    when,
)

from annals.dimension import VALIDITY_COLUMNS, Dimension
from annals.functions.dates import covers, date_array, is_inverted, is_open
from annals.functions.rows import all_not_null, as_struct
from annals.operators.dedupe import prune_order_columns, top_row_per_key
from annals.operators.skew import repartition_unless_skewed
from annals.workspace import materialize


def version_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by ``eff_dt``."""
    return Window.partitionBy(*keys).orderBy("eff_dt")


def filter_valid_versions(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the rows that have a non-null key and cover at least one day."""
    return history.filter(all_not_null(dimension.keys) & ~is_inverted())


def distinct_intervals(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the distinct validity intervals per key, materialized for reuse."""
    intervals = filter_valid_versions(history, dimension).select(
        *dimension.keys, *VALIDITY_COLUMNS
    )
    return materialize(intervals.distinct(), "intervals")


def deduplicate_versions(
    history: DataFrame, dimension: Dimension, columns: Sequence[str] = ()
) -> DataFrame:
    """Return ``exp_dt`` and ``columns`` of the top-ranked valid row per key and ``eff_dt``."""
    value_columns = ["exp_dt", *columns]
    precedence = [
        c
        for c in prune_order_columns(dimension.version_precedence, value_columns)
        if c != "eff_dt"
    ]
    valid_df = repartition_unless_skewed(
        filter_valid_versions(history, dimension), dimension.keys
    )
    versions = top_row_per_key(valid_df, [*dimension.keys, "eff_dt"], precedence)
    return versions.select(*dimension.keys, "eff_dt", *value_columns)


def with_previous_version(
    history: DataFrame, dimension: Dimension, columns: Sequence[str]
) -> DataFrame:
    """Deduplicate versions and add the previous version's dates and ``columns`` as ``before``."""
    previous_version = lag(as_struct(["eff_dt", "exp_dt", *columns])).over(
        version_window(dimension.keys)
    )
    return deduplicate_versions(history, dimension, columns).withColumn(
        "before", previous_version
    )


def current(
    history: DataFrame, dimension: Dimension, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return one open version per key. ``columns`` defaults to all but the constant ``exp_dt``."""
    if columns is None:
        columns = [
            c for c in dimension.schema.names if c not in (*dimension.keys, "exp_dt")
        ]
    precedence = prune_order_columns(dimension.version_precedence, columns)
    open_versions = history.filter(is_open() & all_not_null(dimension.keys))
    return top_row_per_key(open_versions, dimension.keys, precedence).select(
        *dimension.keys, *columns
    )


def as_of(
    history: DataFrame, dimension: Dimension, as_of_dates: Sequence[date]
) -> DataFrame:
    """Return the effective version of each key on each date (``as_of``), in a single scan."""
    covers_any_date = reduce(operator.or_, map(covers, as_of_dates), lit(False))
    candidate_versions = (
        history.filter(all_not_null(dimension.keys) & covers_any_date)
        .withColumn("as_of", explode(date_array(as_of_dates)))
        .filter("as_of BETWEEN eff_dt AND exp_dt")
    )
    effective_versions = top_row_per_key(
        candidate_versions, [*dimension.keys, "as_of"], dimension.version_precedence
    )
    return effective_versions.select("as_of", *dimension.schema.names)


def effective_periods(
    history: DataFrame, dimension: Dimension, columns: Sequence[str]
) -> DataFrame:
    """Split each key's history into non-overlapping periods from ``valid_from`` to ``valid_to``.

    Each period has the ``eff_dt``, ``exp_dt`` and ``columns`` of its effective version. A version
    is superseded when the next one starts. If it expires after that one, it is only interrupted
    and resumes once the later versions have expired. A consistent history has no interruptions.
    """
    key_window = version_window(dimension.keys)
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    interrupted_versions = collect_list(
        expr("IF(exp_dt > _next_end, _version, NULL)")
    ).over(preceding_window)

    def build_period(start_date: Column, version: Column) -> Column:
        end_date = least(version["exp_dt"], col("_horizon"))
        return struct(
            start_date.alias("valid_from"),
            end_date.alias("valid_to"),
            version.alias("version"),
        )

    def append_resumed_period(periods: Column, version: Column) -> Column:
        resumed = build_period(
            date_add(element_at(periods, -1)["valid_to"], 1), version
        )
        is_non_empty = resumed["valid_from"] <= resumed["valid_to"]
        return when(is_non_empty, concat(periods, array(resumed))).otherwise(periods)

    initial_periods = array(build_period(col("eff_dt"), col("_version")))
    return (
        deduplicate_versions(history, dimension, columns)
        .select(
            *dimension.keys,
            *VALIDITY_COLUMNS,
            as_struct([*VALIDITY_COLUMNS, *columns]).alias("_version"),
            date_sub(lead("eff_dt").over(key_window), 1).alias("_horizon"),
            lead("exp_dt").over(key_window).alias("_next_end"),
        )
        .withColumn("_interrupted", reverse(interrupted_versions))
        .select(
            *dimension.keys,
            inline(aggregate("_interrupted", initial_periods, append_resumed_period)),
        )
        .select(*dimension.keys, "valid_from", "valid_to", "version.*")
    )


def merge_contiguous_versions(
    history: DataFrame, dimension: Dimension, columns: Sequence[str] = ()
) -> DataFrame:
    """Merge a key's adjacent or overlapping versions that have equal values in ``columns``.

    Returns one row per maximal contiguous date range; ``source_rows`` counts the merged rows.
    """
    group_columns = [*dimension.keys, *columns]
    group_window = version_window(group_columns)
    max_previous_expiry = F.max("exp_dt").over(
        group_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        repartition_unless_skewed(
            filter_valid_versions(history, dimension), dimension.keys
        )
        .groupBy(*group_columns, "eff_dt")
        .agg(F.max("exp_dt").alias("exp_dt"), count("*").alias("source_rows"))
        .withColumn("_after_gap", datediff("eff_dt", max_previous_expiry) > 1)
        .withColumn("_stretch", count_if("_after_gap").over(group_window))
        .groupBy(*group_columns, "_stretch")
        .agg(
            F.min("eff_dt").alias("eff_dt"),
            F.max("exp_dt").alias("exp_dt"),
            F.sum("source_rows").alias("source_rows"),
        )
        .drop("_stretch")
    )
