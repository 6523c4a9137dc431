"""SCD Type 2 merge of a snapshot into a history table.

Closed versions pass through without a shuffle. Open versions and the snapshot share a single
shuffle by key, which deduplicates the snapshot, compares each open version with its snapshot row
and determines whether to insert a new version. Comparison is null-safe, so every open version is
either kept or closed, and never dropped.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc_nulls_last,
    first,
    lit,
    row_number,
    when,
)

from annals.dimension import EXTRACT_DATE_COLUMN, VALIDITY_COLUMNS, Dimension
from annals.functions.dates import OPEN_END, day_before, is_inverted, is_open
from annals.functions.rows import (
    conform_to_schema,
    all_not_null,
    as_struct,
    null_safe_equals,
)
from annals.operators.dedupe import prune_order_columns, top_row_per_key
from annals.operators.skew import HotKeys, is_broadcastable, lookup_join

UNCHANGED = "unchanged"
CHANGED = "changed"
MISSING = "missing"
OPENED = "opened"


def with_extract_date(snapshot: DataFrame, dimension: Dimension) -> DataFrame:
    """Rename the snapshot's extract date column to the name used in the history, if any."""
    if dimension.stamp is None:
        return snapshot
    return snapshot.withColumnRenamed(EXTRACT_DATE_COLUMN, dimension.stamp)


def initial_history(
    snapshot: DataFrame,
    dimension: Dimension,
    run_date: date,
    end_date: Column | date = OPEN_END,
) -> DataFrame:
    """Convert snapshot rows to versions effective from ``run_date``, in the history schema."""
    validity = {"eff_dt": lit(run_date), "exp_dt": lit(end_date)}
    return conform_to_schema(
        with_extract_date(snapshot, dimension).withColumns(validity), dimension.schema
    )


def merge_snapshot(
    history: DataFrame,
    snapshot: DataFrame,
    dimension: Dimension,
    run_date: date,
    *,
    close_missing: bool = True,
) -> DataFrame:
    """Merge a snapshot into the history as of ``run_date``.

    Open versions that match their key's snapshot row on the tracked columns are left unchanged. The
    others expire the day before the run, and snapshot rows that match no open version are inserted.
    Disable ``close_missing`` for a partial snapshot, where a missing key does not imply a delete.
    """
    source = initial_history(snapshot, dimension, run_date)
    return merge_versions(
        history, source, dimension, run_date, close_missing=close_missing
    )


def merge_versions(
    history: DataFrame,
    source: DataFrame,
    dimension: Dimension,
    run_date: date,
    *,
    close_missing: bool = True,
    one_per_key: bool = False,
) -> DataFrame:
    """Merge source versions that start on ``run_date`` and may already have an expiry date.

    An open version that matches its source row takes that row's expiry date. A source row expiring
    the day before the run therefore acts as a delete: it closes the key's versions and adds none.
    """
    classified = classify(
        history.filter(is_open()), source, dimension, one_per_key=one_per_key
    )
    return history.filter(~is_open()).unionByName(
        _apply_outcomes(classified, run_date, close_missing)
    )


def merge_overwriting(
    history: DataFrame,
    snapshot: DataFrame,
    dimension: Dimension,
    run_date: date,
    columns: Sequence[str],
) -> DataFrame:
    """Merge a snapshot and overwrite ``columns`` in all versions of its keys (SCD Type 1)."""
    source = initial_history(snapshot, dimension, run_date)
    deduped_source = _deduplicate_source(source, dimension, columns)
    overwrite_exprs = _overwrite_from_source(columns, all_not_null(["offer"]))

    closed = lookup_join(
        history.filter(~is_open()), deduped_source, dimension.keys
    ).withColumns(overwrite_exprs)
    classified = classify(history.filter(is_open()), source, dimension).withColumns(
        overwrite_exprs
    )
    return _apply_outcomes(classified, run_date).unionByName(closed.drop("offer"))


def merge_widening(
    history: DataFrame,
    snapshot: DataFrame,
    dimension: Dimension,
    run_date: date,
    *,
    close_missing: bool = True,
) -> DataFrame:
    """Merge with schema evolution, adding dimension attributes that the history lacks.

    The new columns are not compared in this run, or every key would get a new version. Versions
    that are open afterwards take the snapshot's values for them, and closed versions get null.
    """
    if dropped_columns := [
        c for c in history.columns if c not in dimension.schema.names
    ]:
        raise ValueError(f"the dimension lacks the history's columns {dropped_columns}")
    added_columns = [c for c in dimension.attributes if c not in history.columns]
    widened = conform_to_schema(
        history.withColumns({c: lit(None) for c in added_columns}), dimension.schema
    )
    comparison_dimension = dimension.tracking(
        c for c in dimension.tracked if c not in added_columns
    )

    source = initial_history(snapshot, dimension, run_date)
    classified = classify(widened.filter(is_open()), source, comparison_dimension)
    populated = classified.withColumns(
        _overwrite_from_source(added_columns, col("outcome") == UNCHANGED)
    )
    return widened.filter(~is_open()).unionByName(
        _apply_outcomes(populated, run_date, close_missing)
    )


def classify_stored(
    target: DataFrame, source: DataFrame, dimension: Dimension
) -> DataFrame:
    """Like ``classify``, but return only target rows. Without inserts, a lookup join is enough."""
    joined = lookup_join(
        target,
        _deduplicate_source(source, dimension, _source_fields(dimension)),
        dimension.keys,
    )
    return joined.select(
        *target.columns, "offer", _merge_outcome(dimension).alias("outcome")
    )


def classify(
    target: DataFrame,
    source: DataFrame,
    dimension: Dimension,
    *,
    one_per_key: bool = False,
) -> DataFrame:
    """Assign merge outcomes by comparing target and source versions, both in the history schema.

    Source rows with a null key are ignored. The rest are deduplicated to the greatest row per key
    by the dimension's snapshot precedence. Set ``one_per_key`` if source keys are known to be
    unique, which skips sampling the source for hot keys.

    Returns every target row with the ``outcome`` unchanged, changed or missing, and every
    deduplicated source row that matches no target row with the outcome opened. The ``offer`` struct
    holds the source row selected for the key.
    """
    keys = dimension.keys
    source = source.filter(all_not_null(keys))
    if is_broadcastable(source) and not is_broadcastable(target):
        deduped_source = _deduplicate_source(
            source, dimension, _source_fields(dimension)
        )
        return _classify_by_broadcast(target, deduped_source, dimension)

    hot_keys = HotKeys.of(target if one_per_key else target.unionByName(source), keys)
    if not hot_keys:
        return _classify_by_shuffle(target, source, dimension)
    regular_target, hot_target = hot_keys.split(target)
    regular_source, hot_source = hot_keys.split(source)
    # Hot keys are few, so collect their deduplicated source rows once rather than recompute them
    # for all three uses. If there are none, as for the null key, Spark optimizes the joins away.
    deduped_source = _deduplicate_source(
        hot_source, dimension, _source_fields(dimension)
    )
    deduped_source = target.sparkSession.createDataFrame(
        deduped_source.toArrow(), deduped_source.schema
    )
    return _classify_by_shuffle(regular_target, regular_source, dimension).unionByName(
        _classify_by_broadcast(hot_target, deduped_source, dimension)
    )


def _classify_by_shuffle(
    target: DataFrame, source: DataFrame, dimension: Dimension
) -> DataFrame:
    """Classify rows of non-skewed keys with a single shuffle and sort."""
    key_window = Window.partitionBy(*dimension.keys)
    precedence_window = key_window.orderBy(desc_nulls_last("_bid")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_source = col("_offered")
    return (
        target.withColumn("_offered", lit(False))
        .unionByName(source.withColumn("_offered", lit(True)))
        .repartition(*dimension.keys)
        .withColumn("_bid", when(is_source, as_struct(_source_fields(dimension))))
        .select(
            "*",
            row_number().over(precedence_window).alias("_place"),
            first("_bid").over(precedence_window).alias("offer"),
        )
        .withColumn(
            "outcome", when(is_source, OPENED).otherwise(_merge_outcome(dimension))
        )
        .withColumn("_held", F.max(col("outcome") == UNCHANGED).over(key_window))
        .filter("NOT _offered OR (_place = 1 AND NOT _held)")
        .drop("_offered", "_bid", "_place", "_held")
    )


def _classify_by_broadcast(
    target: DataFrame, deduped_source: DataFrame, dimension: Dimension
) -> DataFrame:
    """Classify rows by broadcasting a small source, which avoids shuffling the target."""
    keys = list(dimension.keys)
    classified = target.join(broadcast(deduped_source), keys, "left").select(
        *target.columns, "offer", _merge_outcome(dimension).alias("outcome")
    )
    unchanged_keys = (
        classified.filter(col("outcome") == UNCHANGED).select(*keys).distinct()
    )
    opened = deduped_source.join(broadcast(unchanged_keys), keys, "left_anti").select(
        *keys, "offer.*", "offer", lit(OPENED).alias("outcome")
    )
    return classified.unionByName(opened)


def _source_fields(dimension: Dimension) -> list[str]:
    """Return the source fields in order of precedence for deduplication."""
    return [*dimension.snapshot_precedence, *VALIDITY_COLUMNS]


def _deduplicate_source(
    source: DataFrame, dimension: Dimension, columns: Sequence[str]
) -> DataFrame:
    """Return the highest-precedence row per key, with its ``columns`` in the ``offer`` struct."""
    keys = dimension.keys
    top_rows = top_row_per_key(
        source.filter(all_not_null(keys)),
        keys,
        prune_order_columns(_source_fields(dimension), columns),
    )
    return top_rows.select(*keys, as_struct(columns).alias("offer"))


def _merge_outcome(dimension: Dimension) -> Column:
    return (
        when(null_safe_equals("offer", dimension.tracked), UNCHANGED)
        .when(all_not_null(["offer"]), CHANGED)
        .otherwise(MISSING)
    )


def _overwrite_from_source(
    columns: Sequence[str], condition: Column
) -> dict[str, Column]:
    return {c: when(condition, col("offer")[c]).otherwise(col(c)) for c in columns}


def _apply_outcomes(
    classified: DataFrame, run_date: date, close_missing: bool = True
) -> DataFrame:
    """Convert the result of ``classify`` to history rows."""
    outcome = col("outcome")
    closing_outcomes = [CHANGED, MISSING] if close_missing else [CHANGED]
    end_date = (
        when(outcome.isin(closing_outcomes), day_before(run_date))
        .when(outcome == UNCHANGED, col("offer.exp_dt"))
        .otherwise(col("exp_dt"))
    )
    is_delete = (outcome == OPENED) & is_inverted()
    return (
        classified.filter(~is_delete)
        .withColumn("exp_dt", end_date)
        .drop("offer", "outcome")
    )
