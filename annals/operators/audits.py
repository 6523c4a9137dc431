"""Data quality checks for history tables. A valid history yields no rows, except legitimate gaps."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    expr,
    lead,
    least,
    when,
)

from annals.dimension import VALIDITY_COLUMNS, Dimension
from annals.functions.dates import covers, is_inverted, is_open
from annals.functions.rows import all_of, all_not_null, as_struct
from annals.operators.merge import initial_history
from annals.operators.skew import repartition_unless_skewed
from annals.operators.temporal_joins import overlap_join
from annals.operators.timeline import (
    version_window,
    distinct_intervals,
    deduplicate_versions,
)


def find_integrity_violations(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Find keys with multiple open rows, inverted intervals, duplicates or conflicting start dates.

    Rows with a null key form one group, which is always reported.
    """
    keys = dimension.keys
    copy_count = col("_copies")
    count_columns = ("row_count", "open_rows", "inverted_rows", "repeated_rows")
    has_violation = expr(
        "open_rows > 1 OR inverted_rows + repeated_rows + conflicting_starts > 0"
    )
    return (
        repartition_unless_skewed(history, keys)
        .groupBy(*history.columns)
        .agg(count("*").alias("_copies"))
        .groupBy(*keys, "eff_dt")
        .agg(
            F.sum(copy_count).alias("row_count"),
            F.sum(copy_count * is_open().cast("int")).alias("open_rows"),
            F.sum(copy_count * is_inverted().cast("int")).alias("inverted_rows"),
            F.sum(copy_count - 1).alias("repeated_rows"),
            (count("*") > 1).alias("conflict"),
        )
        .groupBy(*keys)
        .agg(
            *(F.sum(c).alias(c) for c in count_columns),
            count_if("conflict").alias("conflicting_starts"),
        )
        .filter(has_violation | ~all_not_null(keys))
    )


def find_overlaps(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Find each pair of distinct overlapping intervals per key, with the earlier one first."""
    keys = dimension.keys
    intervals = distinct_intervals(history, dimension)
    first_bounds = ("first_eff_dt", "first_exp_dt")
    second_bounds = ("second_eff_dt", "second_exp_dt")
    pairs = overlap_join(
        intervals.toDF(*keys, *second_bounds),
        intervals.toDF(*keys, *first_bounds),
        keys,
        ("second_eff_dt", "second_eff_dt"),
        first_bounds,
    )
    shared_days = datediff(least("first_exp_dt", "second_exp_dt"), "second_eff_dt") + 1
    return pairs.filter(
        "first_eff_dt < second_eff_dt OR first_exp_dt < second_exp_dt"
    ).select(*keys, *first_bounds, *second_bounds, shared_days.alias("shared_days"))


def find_invalid_intervals(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Find versions that are inverted, share a start date or overlap the next version.

    Returns their key and ``eff_dt``. The result is empty if and only if no version is inverted and
    no key has two versions on any day. This is cheaper than listing pairs with ``find_overlaps``.
    """
    keys = dimension.keys
    return (
        repartition_unless_skewed(history.select(*keys, *VALIDITY_COLUMNS), keys)
        .groupBy(*keys, "eff_dt")
        .agg(F.max("exp_dt").alias("exp_dt"), count("*").alias("_rows"))
        .withColumn("_next_start", lead("eff_dt").over(version_window(keys)))
        .filter(is_inverted() | expr("_rows > 1 OR exp_dt >= _next_start"))
        .select(*keys, "eff_dt")
    )


def find_gaps(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Find date ranges between a key's versions that no version covers."""
    preceding_window = version_window(dimension.keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        deduplicate_versions(history, dimension)
        .select(
            *dimension.keys,
            date_add(F.max("exp_dt").over(preceding_window), 1).alias("gap_start"),
            date_sub("eff_dt", 1).alias("gap_end"),
        )
        .withColumn("gap_days", datediff("gap_end", "gap_start") + 1)
        .filter("gap_days > 0")
    )


def find_snapshot_mismatches(
    history: DataFrame, snapshot: DataFrame, dimension: Dimension, run_date: date
) -> DataFrame:
    """Find keys whose history as of ``run_date`` doesn't match that run's snapshot."""
    keys = dimension.keys
    history_rows = history.filter(covers(run_date)).select(
        *keys, as_struct(dimension.tracked).alias("old")
    )
    snapshot_rows = initial_history(snapshot, dimension, run_date).select(
        *keys, as_struct(dimension.snapshot_precedence).alias("new")
    )
    issue = (
        when(~all_not_null(["old"]), "missing_in_history")
        .when(~all_not_null(["new"]), "missing_in_snapshot")
        .when(col("covering_rows") > 1, "several_versions")
        .when(~all_of(dimension.tracked, "old.{c} <=> new.{c}"), "values_differ")
    )
    return (
        history_rows.unionByName(snapshot_rows, allowMissingColumns=True)
        .filter(all_not_null(keys))
        .groupBy(*keys)
        .agg(
            count("old").alias("covering_rows"),
            F.max("old").alias("old"),
            F.max("new").alias("new"),
        )
        .select(*keys, issue.alias("issue"), "covering_rows")
        .filter("issue IS NOT NULL")
    )
