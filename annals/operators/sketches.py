"""Approximate aggregates from mergeable sketches. Only sketches are shuffled, never raw rows."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    xxhash64,
)

from annals.functions.rows import array_of, all_not_null

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8 percent.
_REGISTER_BITS = 14
# Quantiles have a relative rank error of about 1/2000.
_QUANTILE_ACCURACY = 2000
# Keeps the count error for frequent keys below 1/20 of the requested share.
_COUNTERS_PER_REPORTED_KEY = 100


def approx_monthly_distinct_keys(changes: DataFrame, key: str) -> DataFrame:
    """Count change feed rows per month and estimate monthly and cumulative distinct users."""
    cumulative_sketch = hll_union_agg("_sketch").over(Window.orderBy("change_month"))
    return (
        changes.filter(all_not_null([key]))
        .groupBy(_change_month())
        .agg(
            count("*").alias("feed_rows"),
            hll_sketch_agg(xxhash64(key), _REGISTER_BITS).alias("_sketch"),
        )
        .select(
            "change_month",
            "feed_rows",
            hll_sketch_estimate("_sketch").alias("month_users"),
            hll_sketch_estimate(cumulative_sketch).alias("users_so_far"),
        )
    )


def frequent_keys(changes: DataFrame, key: str, min_share: float = 0.01) -> DataFrame:
    """Find the keys that account for at least ``min_share`` of each month's change feed rows.

    The threshold is 75% of ``min_share``, so estimation error does not cause false negatives.
    """
    threshold = 0.75 * min_share
    k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(_COUNTERS_PER_REPORTED_KEY / min_share)
    top_k = call_function("approx_top_k", col(key), lit(k), lit(max_items_tracked))
    return (
        changes.filter(all_not_null([key]))
        .groupBy(_change_month())
        .agg(count("*").alias("month_rows"), top_k.alias("_top"))
        .select(
            "change_month", "month_rows", inline("_top").alias(key, "estimated_rows")
        )
        .filter(col("estimated_rows") >= threshold * col("month_rows"))
        .select("change_month", key, "month_rows", "estimated_rows")
    )


def snapshot_quantiles(
    snapshots: DataFrame, columns: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Estimate the given percentiles (``pct``) per snapshot and column, omitting all-null columns."""
    quantiles_sql = ", ".join(str(percentile / 100) for percentile in percentiles)
    summary_template = f"""struct(
        {{name}} AS column_name,
        count({{c}}) AS value_count,
        percentile_approx({{c}}, array({quantiles_sql}), {_QUANTILE_ACCURACY}) AS _estimates
    )"""
    estimates_by_percentile = map_from_arrays(lit(list(percentiles)), "_estimates")
    return (
        snapshots.groupBy("run_date")
        .agg(array_of(columns, summary_template).alias("_summaries"))
        .select("run_date", inline("_summaries"))
        .select("*", explode(estimates_by_percentile).alias("pct", "estimate"))
        .select("run_date", "column_name", "pct", "value_count", "estimate")
    )


def _change_month() -> Column:
    return expr("trunc(date(changed_at), 'month') AS change_month")
