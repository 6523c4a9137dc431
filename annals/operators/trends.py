"""Trend reports over an SCD2 history.

Daily and monthly series never explode a version into one row per day. Each interval emits a
positive delta at its start and a negative one after its end, and a running sum gives the totals.
Only these running sums use unpartitioned windows, and they process at most one row per day.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    row_number,
    sequence,
    when,
)

from annals.dimension import Dimension
from annals.functions.dates import covers, is_open, overlaps_period
from annals.functions.rows import all_of, any_of, array_of, all_not_null, as_struct
from annals.operators.timeline import (
    effective_periods,
    merge_contiguous_versions,
    filter_valid_versions,
    with_previous_version,
)


def daily_totals(
    history: DataFrame,
    dimension: Dimension,
    start_date: date,
    end_date: date,
    sum_columns: Mapping[str, str],
) -> DataFrame:
    """Return ``active_users`` and totals of ``sum_columns`` (alias to column) per ``as_of`` day."""
    measures = ["active_users", *sum_columns]
    deltas = (
        _clip_periods(
            history, dimension, start_date, end_date, list(sum_columns.values())
        )
        .selectExpr(
            "*",
            "stack(2, valid_from, 1L, date_add(valid_to, 1), -1L) AS (as_of, _sign)",
        )
        .select(
            "as_of",
            col("_sign").alias("active_users"),
            *(
                (col("_sign") * col(column)).alias(name)
                for name, column in sum_columns.items()
            ),
        )
    )
    dates = sequence(lit(start_date), lit(end_date), expr("INTERVAL 1 DAY"))
    calendar = history.sparkSession.tvf.explode(dates).toDF("as_of")
    return (
        deltas.unionByName(calendar, allowMissingColumns=True)
        .filter(col("as_of") <= end_date)
        .groupBy("as_of")
        .agg(*(coalesce(F.sum(m), lit(0)).alias(m) for m in measures))
        .select(
            "as_of",
            *(F.sum(m).over(Window.orderBy("as_of")).alias(m) for m in measures),
        )
    )


def time_weighted_means(
    history: DataFrame,
    dimension: Dimension,
    start_date: date,
    end_date: date,
    mean_columns: Mapping[str, str],
) -> DataFrame:
    """Return ``covered_days`` and day-weighted means of ``mean_columns`` (alias to column) per key."""
    duration_days = datediff("valid_to", "valid_from") + 1

    def weighted_mean(column: str) -> Column:
        value = col(column).cast("double")
        return F.sum(duration_days * value) / F.sum(
            when(value.isNotNull(), duration_days)
        )

    return (
        _clip_periods(
            history, dimension, start_date, end_date, list(mean_columns.values())
        )
        .groupBy(*dimension.keys)
        .agg(
            F.sum(duration_days).cast("int").alias("covered_days"),
            *(
                weighted_mean(column).alias(name)
                for name, column in mean_columns.items()
            ),
        )
    )


def net_changes(
    history: DataFrame,
    dimension: Dimension,
    start_date: date,
    end_date: date,
    delta_columns: Mapping[str, str],
) -> DataFrame:
    """Return the keys that 'joined', 'left' or 'changed' between two dates.

    ``delta_columns`` maps output names to source columns. Each output is the value on ``end_date``
    minus the value on ``start_date``.
    """
    version = as_struct(dimension.version_precedence)
    status = (
        when(~all_not_null(["old"]), "joined")
        .when(~all_not_null(["new"]), "left")
        .when(~all_of(dimension.tracked, "old.{c} <=> new.{c}"), "changed")
    )
    old, new = col("old"), col("new")
    return (
        history.filter(
            all_not_null(dimension.keys) & (covers(start_date) | covers(end_date))
        )
        .groupBy(*dimension.keys)
        .agg(
            F.max(when(covers(start_date), version)).alias("old"),
            F.max(when(covers(end_date), version)).alias("new"),
        )
        .select(
            *dimension.keys,
            status.alias("status"),
            *(
                (new[c].cast("bigint") - old[c]).alias(name)
                for name, c in delta_columns.items()
            ),
        )
        .filter("status IS NOT NULL")
    )


def version_deltas(
    history: DataFrame, dimension: Dimension, counters: Sequence[str]
) -> DataFrame:
    """Extend ``with_previous_version`` with ``changed_columns`` and a ``counter_fell`` flag."""
    changed_columns = array_of(
        dimension.tracked, "IF({c} <=> before.{c}, NULL, {name})"
    )
    any_counter_decreased = any_of(counters, "({c} < before.{c}) IS TRUE")
    has_previous_version = all_not_null(["before"])
    return with_previous_version(history, dimension, dimension.tracked).withColumns(
        {
            "changed_columns": when(
                has_previous_version, concat_ws(",", changed_columns)
            ),
            "counter_fell": when(has_previous_version, any_counter_decreased),
        }
    )


def column_volatility(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Count ``changes`` and ``sole_changes`` between contiguous versions per tracked column.

    In a sole change no other tracked column differs, so this column alone caused the new version.
    """
    changed_columns = array_of(dimension.tracked, "IF({c} <=> before.{c}, '', {name})")
    all_columns = history.sparkSession.tvf.explode(
        array_of(dimension.tracked, "{name}")
    )
    return (
        with_previous_version(history, dimension, dimension.tracked)
        .filter("eff_dt <= date_add(before.exp_dt, 1)")
        .select(array_remove(changed_columns, "").alias("_changed"))
        .selectExpr("explode(_changed) AS column_name", "size(_changed) = 1 AS _alone")
        .unionByName(all_columns.toDF("column_name"), allowMissingColumns=True)
        .groupBy("column_name")
        .agg(count("_alone").alias("changes"), count_if("_alone").alias("sole_changes"))
    )


def top_gainers(
    history: DataFrame, dimension: Dimension, column: str, top_n: int
) -> DataFrame:
    """Return the top keys by ``column`` increase per run. Tasks shuffle only their local top N."""
    rank_window = Window.partitionBy("eff_dt").orderBy(desc("gain"), *dimension.keys)
    return (
        with_previous_version(history, dimension, [column])
        .withColumn("gain", col(column).cast("bigint") - col("before")[column])
        .filter("gain > 0")
        .select(
            "eff_dt",
            row_number().over(rank_window).alias("place"),
            *dimension.keys,
            "gain",
        )
        .filter(col("place") <= top_n)
    )


def run_movements(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Count the users who entered, changed and left in each past run, with a running net total."""
    net_users = F.sum(expr("entered_users - left_users")).over(
        Window.orderBy("run_date")
    )
    return (
        filter_valid_versions(history, dimension)
        .withColumn("_closed_on", when(~is_open(), date_add("exp_dt", 1)))
        .selectExpr(
            "*", "stack(2, eff_dt, true, _closed_on, false) AS (run_date, _start)"
        )
        .filter("run_date IS NOT NULL")
        .groupBy(*dimension.keys, "run_date")
        .agg(expr("bool_or(_start) AS _starts"), expr("bool_or(NOT _start) AS _ends"))
        .groupBy("run_date")
        .agg(
            expr("count_if(NOT _ends) AS entered_users"),
            expr("count_if(_starts AND _ends) AS changed_users"),
            expr("count_if(NOT _starts) AS left_users"),
        )
        .withColumn("net_users", net_users)
    )


def cohort_retention(
    history: DataFrame, dimension: Dimension, end_date: date
) -> DataFrame:
    """Return month-end retention up to ``end_date``, with cohorts defined by first-seen month."""
    first_seen_date = F.min("eff_dt").over(Window.partitionBy(*dimension.keys))
    deltas = (
        merge_contiguous_versions(history, dimension)
        .withColumn("_first_day", first_seen_date)
        .selectExpr(
            "last_day(_first_day) AS cohort",
            """stack(
                2,
                last_day(eff_dt), 1, int(eff_dt = _first_day),
                last_day(date_add(exp_dt, 1)), -1, 0
            ) AS (_month, _present, _joined)""",
        )
        .filter(col("_month") <= end_date)
        .groupBy("cohort", "_month")
        .agg(F.sum("_present").alias("_present"), F.sum("_joined").alias("_joined"))
    )
    cohort_window = Window.partitionBy("cohort").orderBy("_month")
    valid_until = coalesce(
        date_sub(lead("_month").over(cohort_window), 1), lit(end_date)
    )
    months = expr("sequence(trunc(_month, 'month'), _holds_until, INTERVAL 1 MONTH)")
    return (
        deltas.select(
            "cohort",
            "_month",
            valid_until.alias("_holds_until"),
            F.sum("_joined").over(cohort_window).alias("cohort_users"),
            F.sum("_present").over(cohort_window).alias("present_users"),
        )
        .withColumn("_month_start", explode(months))
        .filter("last_day(_month_start) <= _holds_until")
        .selectExpr(
            "cohort",
            "last_day(_month_start) AS month_end",
            "cohort_users",
            "present_users",
            "present_users / cohort_users AS retention",
        )
    )


def _clip_periods(
    history: DataFrame,
    dimension: Dimension,
    start_date: date,
    end_date: date,
    columns: Sequence[str],
) -> DataFrame:
    clipped_bounds = {
        "valid_from": greatest("valid_from", lit(start_date)),
        "valid_to": least("valid_to", lit(end_date)),
    }
    periods = effective_periods(
        history.filter(overlaps_period(start_date, end_date)), dimension, columns
    )
    return periods.withColumns(clipped_bounds).filter("valid_from <= valid_to")
