"""Reproduce the merge logic of legacy four-branch jobs, including their bugs.

Use this to validate a migration against the output of those jobs. Nulls cause rows to be dropped,
duplicate keys cause join fan-out, and a version can be both kept and closed. New histories should
use ``annals.operators.merge``.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, explode, expr, lit, when

from annals.dimension import Dimension
from annals.functions.dates import day_before, is_open
from annals.functions.rows import all_of, format_columns, as_struct
from annals.operators.dedupe import diff_with_counts, expand_copies
from annals.operators.merge import initial_history, merge_snapshot
from annals.operators.skew import HotKeys, skew_safe_full_join
from annals.workspace import materialize


def legacy_merge(
    history: DataFrame,
    snapshot: DataFrame,
    dimension: Dimension,
    run_date: date,
    also_closing: Sequence[str] = (),
) -> DataFrame:
    """Run the legacy merge, setting ``branch`` to 'carried', 'unchanged', 'opened' or 'closed'.

    ``also_closing`` lists untracked columns whose change closes a version without opening one.
    The legacy rules emit rows for each pair of an open version and a snapshot row with the same
    key, so a key duplicated on both sides produces a Cartesian product in the output.
    """
    existing, incoming = _prepare_join_sides(history, snapshot, dimension, run_date)
    keys = list(dimension.keys)
    hot_keys = HotKeys.of(
        existing.unionByName(incoming, allowMissingColumns=True), keys
    )
    (existing, hot_existing), (incoming, hot_incoming) = hot_keys.split(
        existing
    ), hot_keys.split(incoming)
    merged = _build_output_rows(
        existing.join(incoming, keys, "full"), dimension, run_date, also_closing
    )
    if hot_keys:
        pairs = _full_join_with_counts(hot_existing, hot_incoming, keys)
        merged = merged.unionByName(
            expand_copies(_build_output_rows(pairs, dimension, run_date, also_closing))
        )
    return (
        history.filter(~is_open())
        .withColumn("branch", lit("carried"))
        .unionByName(merged)
    )


def legacy_differences(
    history: DataFrame,
    snapshot: DataFrame,
    dimension: Dimension,
    run_date: date,
    also_closing: Sequence[str] = (),
) -> DataFrame:
    """Return the rows added or removed by switching a run from the legacy to the null-safe merge.

    Each distinct row appears once with its ``effect`` and ``copies`` count, which avoids fan-out.
    """
    pairs = _full_join_with_counts(
        *_prepare_join_sides(history, snapshot, dimension, run_date), dimension.keys
    )
    legacy_rows = _build_output_rows(pairs, dimension, run_date, also_closing).drop(
        "branch"
    )
    null_safe_rows = merge_snapshot(
        history.filter(is_open()), snapshot, dimension, run_date
    )
    return diff_with_counts(legacy_rows, null_safe_rows).withColumnRenamed(
        "_copies", "copies"
    )


def _prepare_join_sides(
    history: DataFrame, snapshot: DataFrame, dimension: Dimension, run_date: date
) -> tuple[DataFrame, DataFrame]:
    """Return open versions as struct ``old`` and snapshot versions as ``new``, with their join keys."""
    keys = dimension.keys
    version_struct = as_struct(dimension.schema.names)
    existing = history.filter(is_open()).select(*keys, version_struct.alias("old"))
    incoming = initial_history(snapshot, dimension, run_date).select(
        *keys, version_struct.alias("new")
    )
    return existing, incoming


def _full_join_with_counts(
    existing: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join the distinct rows of both sides, with each pair's count as ``_copies``."""
    combined = existing.unionByName(incoming, allowMissingColumns=True)
    row_counts = materialize(
        combined.groupBy(*combined.columns).agg(count("*").alias("_n")), "counted_rows"
    )
    old_counts = row_counts.filter("old IS NOT NULL").select(
        *keys, "old", col("_n").alias("_olds")
    )
    new_counts = row_counts.filter("new IS NOT NULL").select(
        *keys, "new", col("_n").alias("_news")
    )
    copy_count_expr = "coalesce(_olds, 1) * coalesce(_news, 1) AS _copies"
    return skew_safe_full_join(old_counts, new_counts, keys).selectExpr(
        "old", "new", copy_count_expr
    )


def _build_output_rows(
    pairs: DataFrame, dimension: Dimension, run_date: date, also_closing: Sequence[str]
) -> DataFrame:
    """Build one output row per joined pair and matching branch, keeping ``_copies`` if present."""
    count_columns = {"_copies"} & set(pairs.columns)
    end_date = when(col("branch") == "closed", day_before(run_date)).otherwise(
        col("exp_dt")
    )
    return (
        pairs.withColumn("equal", all_of(dimension.tracked, "old.{c} = new.{c}"))
        .select(
            "old",
            "new",
            *count_columns,
            explode(_matching_branches(also_closing)).alias("branch")
        )
        .filter("branch IS NOT NULL")
        .selectExpr(
            "IF(branch = 'opened', new, old) AS version", "branch", *count_columns
        )
        .select("version.*", "branch", *count_columns)
        .withColumn("exp_dt", end_date)
    )


def _matching_branches(also_closing: Sequence[str]) -> Column:
    """Return the branches that match a pair. A condition that evaluates to null doesn't match."""
    close_conditions = [
        "new IS NULL",
        "NOT equal",
        *format_columns(also_closing, "old.{c} != new.{c}"),
    ]
    return array(
        when(col("equal"), "unchanged"),
        when(expr("old IS NULL OR NOT equal"), "opened"),
        when(expr(" OR ".join(close_conditions)), "closed"),
    )
