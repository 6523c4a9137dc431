"""Detect anomalous counter changes using thresholds learned from the history.

Limits on the monthly increase and the absolute decrease are estimated per counter and order of
magnitude. They use only tail quantiles, so outliers already in the history don't widen them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    datediff,
    expr,
    greatest,
    lead,
    lit,
    percentile,
)

from annals.dimension import Dimension
from annals.functions.rows import (
    all_not_null,
    as_struct,
    unpivot_columns,
    null_safe_equals,
)
from annals.operators.snapshots import deduplicate_snapshots
from annals.operators.timeline import (
    current,
    filter_valid_versions,
    with_previous_version,
)

_RISE_QUANTILE = 0.99
_FALL_QUANTILE = 0.001
# Size bands grow by a factor of four, so this band covers the largest 32-bit counter value.
_MAX_BAND = 15
# Resolution of the log-scale growth histogram.
_BUCKETS_PER_DOUBLING = 4


def fit_growth_limits(
    history_df: DataFrame,
    dimension: Dimension,
    counters: Sequence[str],
    tolerance: float = 3.0,
) -> DataFrame:
    """Estimate the ``monthly_rise`` and ``fall`` limits for each counter and size ``band``.

    A band with no observations inherits the limits of the nearest smaller observed band.
    """
    growth_sql = "IF(new < old, new - old, (new - old) / _months)"
    bucket_sql = f"signum({growth_sql}) * ceil({_BUCKETS_PER_DOUBLING} * log2(1 + abs({growth_sql})))"

    def estimate_limit(direction: int, quantile: float) -> Column:
        bucket_edge = greatest(
            direction * percentile("_bucket", quantile, col("count")), lit(0)
        )
        return tolerance * 2 ** (bucket_edge / _BUCKETS_PER_DOUBLING)

    band_window = Window.partitionBy("column_name").orderBy("band")
    return (
        with_previous_version(history_df, dimension, counters)
        .filter(all_not_null(["before"]))
        .select(
            _months_elapsed(col("before.exp_dt"), col("eff_dt")),
            _unpivot_counter_changes(counters),
        )
        .filter("old IS NOT NULL AND new IS NOT NULL")
        .groupBy("column_name", _size_band(), expr(bucket_sql).alias("_bucket"))
        .count()
        .groupBy("column_name", "band")
        .agg(
            estimate_limit(1, _RISE_QUANTILE).alias("monthly_rise"),
            estimate_limit(-1, _FALL_QUANTILE).alias("fall"),
        )
        .withColumn("_next_band", lead("band", 1, _MAX_BAND + 1).over(band_window))
        .withColumn("band", expr("explode(sequence(band, _next_band - 1))"))
        .drop("_next_band")
    )


def detect_counter_anomalies(
    history_df: DataFrame,
    snapshots_df: DataFrame,
    dimension: Dimension,
    counters: Sequence[str],
) -> DataFrame:
    """Find counter values outside their expected range in snapshots newer than the history.

    The range is based on the key's open version and widens with the months since the last run.
    ``finding`` is 'jump' above the range, 'drop' below it, and 'negative' below zero.
    """
    keys = list(dimension.keys)
    last_run_date = lit(
        filter_valid_versions(history_df, dimension).agg(F.max("eff_dt")).first()[0]
    ).cast("date")
    current_df = current(history_df, dimension, counters).select(
        *keys, as_struct(counters).alias("before")
    )
    incoming_df = deduplicate_snapshots(
        snapshots_df.filter(col("run_date") > last_run_date), dimension, counters
    )
    anomaly_type = expr("""CASE
            WHEN snapshot_value < 0 THEN 'negative'
            WHEN snapshot_value < plausible_from THEN 'drop'
            WHEN snapshot_value > plausible_to THEN 'jump'
        END""")
    limits_df = broadcast(fit_growth_limits(history_df, dimension, counters))
    return (
        incoming_df.join(current_df, keys, "left")
        .filter(~null_safe_equals("before", counters))
        .select(
            "run_date",
            *keys,
            _months_elapsed(last_run_date, col("run_date")),
            _unpivot_counter_changes(counters),
        )
        .filter("new IS DISTINCT FROM old")
        .select("*", _size_band())
        .join(limits_df, ["column_name", "band"], "left")
        .selectExpr(
            "run_date",
            *keys,
            "column_name",
            "old AS stored_value",
            "new AS snapshot_value",
            "IF(old < fall, 0, ceil(old - fall)) AS plausible_from",
            "floor(old + monthly_rise * _months) AS plausible_to",
        )
        .withColumn("finding", anomaly_type)
        .filter("finding IS NOT NULL")
    )


def _unpivot_counter_changes(counters: Sequence[str]) -> Column:
    return unpivot_columns(counters, old="bigint(before.{c})", new="bigint({c})")


def _size_band() -> Column:
    return expr(f"least(int(log(4, greatest(old, 0) + 1)), {_MAX_BAND}) AS band")


def _months_elapsed(start_date: Column, end_date: Column) -> Column:
    return greatest(datediff(end_date, start_date) / 30.44, lit(1)).alias("_months")
