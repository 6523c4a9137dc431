"""Dry-run reports that preview a merge without modifying the history."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit

from annals.dimension import Dimension
from annals.functions.dates import day_before, is_open
from annals.functions.rows import (
    all_of,
    all_not_null,
    count_matching,
    unpivot_columns,
    null_safe_equals,
)
from annals.operators.merge import (
    CHANGED,
    MISSING,
    OPENED,
    UNCHANGED,
    classify,
    initial_history,
    classify_stored,
)


def unchanged_versions(
    history: DataFrame, snapshot: DataFrame, dimension: Dimension, run_date: date
) -> DataFrame:
    """Return the open versions the merge would leave unchanged, with their stored values."""
    return _versions_by_outcome(history, snapshot, dimension, run_date, UNCHANGED).drop(
        "offer", "outcome"
    )


def opened_versions(
    history: DataFrame, snapshot: DataFrame, dimension: Dimension, run_date: date
) -> DataFrame:
    """Return the versions the merge would open, with ``reason`` 'new', 'returned' or 'changed'."""
    existing_keys = history.groupBy(*dimension.keys).agg(
        F.max(is_open()).alias("_open")
    )
    reason = expr(
        "CASE WHEN _open THEN 'changed' WHEN NOT _open THEN 'returned' ELSE 'new' END"
    )
    source = initial_history(snapshot, dimension, run_date)
    return (
        classify(history.filter(is_open()), source, dimension)
        .filter(col("outcome") == OPENED)
        .join(existing_keys, list(dimension.keys), "left")
        .select(*history.columns, reason.alias("reason"))
    )


def closed_versions(
    history: DataFrame, snapshot: DataFrame, dimension: Dimension, run_date: date
) -> DataFrame:
    """Return the versions the merge would close, with ``reason`` 'changed' or 'missing'."""
    return (
        _versions_by_outcome(history, snapshot, dimension, run_date, CHANGED, MISSING)
        .withColumn("exp_dt", lit(day_before(run_date)))
        .withColumnRenamed("outcome", "reason")
        .drop("offer")
    )


def null_unsafe_comparison_losses(
    history: DataFrame, snapshot: DataFrame, dimension: Dimension, run_date: date
) -> DataFrame:
    """Return the open versions for which plain ``=`` and ``!=`` comparisons evaluate to null.

    ``null_columns`` counts the tracked columns with a null on either side, and ``really_changed``
    is the result of the null-safe comparison.
    """
    null_column_count = count_matching(
        dimension.tracked, "{c} IS NULL OR offer.{c} IS NULL"
    )
    return (
        _versions_by_outcome(history, snapshot, dimension, run_date, UNCHANGED, CHANGED)
        .filter(all_of(dimension.tracked, "{c} = offer.{c}").isNull())
        .select(
            *dimension.keys,
            "eff_dt",
            null_column_count.alias("null_columns"),
            (col("outcome") == CHANGED).alias("really_changed"),
        )
    )


def stale_untracked_values(
    history: DataFrame, snapshot: DataFrame, dimension: Dimension, run_date: date
) -> DataFrame:
    """Return the untracked values that would remain stale because their version is unchanged."""
    unpivoted_values = unpivot_columns(
        dimension.untracked,
        stored_value="string({c})",
        snapshot_value="string(offer.{c})",
    )
    return (
        _versions_by_outcome(history, snapshot, dimension, run_date, UNCHANGED)
        .filter(~null_safe_equals("offer", dimension.untracked))
        .select(*dimension.keys, "eff_dt", unpivoted_values)
        .filter("stored_value IS DISTINCT FROM snapshot_value")
    )


def outcome_counts(
    history: DataFrame, snapshot: DataFrame, dimension: Dimension, run_date: date
) -> DataFrame:
    """Return one row of version counts: ``unchanged``, ``changed``, ``missing`` and ``opened``."""
    source = initial_history(snapshot, dimension, run_date)
    outcomes = (UNCHANGED, CHANGED, MISSING, OPENED)
    return classify(history.filter(is_open()), source, dimension).agg(
        *(count_if(col("outcome") == outcome).alias(outcome) for outcome in outcomes)
    )


def key_coverage(
    history: DataFrame, snapshot: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return one row of key counts: ``open_keys``, ``snapshot_keys`` and ``missing_keys``.

    A key is missing if it has an open version but is absent from the snapshot.
    """
    keys = dimension.keys
    open_keys = history.filter(is_open()).select(*keys, lit(True).alias("_stored"))
    snapshot_keys = snapshot.select(*keys, lit(False).alias("_stored"))
    return (
        open_keys.unionByName(snapshot_keys)
        .filter(all_not_null(keys))
        .groupBy(*keys)
        .agg(
            expr("bool_or(_stored) AS _open"),
            expr("bool_or(NOT _stored) AS _delivered"),
        )
        .selectExpr(
            "count_if(_open) AS open_keys",
            "count_if(_delivered) AS snapshot_keys",
            "count_if(NOT _delivered) AS missing_keys",
        )
    )


def _versions_by_outcome(
    history: DataFrame,
    snapshot: DataFrame,
    dimension: Dimension,
    run_date: date,
    *outcomes: str
) -> DataFrame:
    source = initial_history(snapshot, dimension, run_date)
    classified = classify_stored(history.filter(is_open()), source, dimension)
    return classified.filter(col("outcome").isin(*outcomes))
