"""Data quality checks for an archive of raw snapshots, and validation of its run requests."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, expr, greatest

from annals.dimension import Dimension
from annals.functions.dates import to_run_date
from annals.functions.rows import all_not_null, unpivot_columns
from annals.operators.skew import repartition_unless_skewed


def find_duplicate_keys(snapshots: DataFrame, dimension: Dimension) -> DataFrame:
    """Find duplicate keys per snapshot, with counts that separate exact duplicates from conflicts.

    Aggregates at progressively coarser grains, so a hot key is first distributed by its values.
    """
    grain = ["run_date", *dimension.keys]
    return (
        repartition_unless_skewed(
            snapshots.filter(all_not_null(dimension.keys)), dimension.keys
        )
        .groupBy(*snapshots.columns)
        .agg(count("*").alias("row_count"))
        .groupBy(*grain, *dimension.tracked)
        .agg(F.sum("row_count").alias("row_count"), count("*").alias("distinct_rows"))
        .groupBy(*grain)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("distinct_rows").alias("distinct_rows"),
            count("*").alias("distinct_tracked"),
        )
        .filter("row_count > 1")
    )


def count_rule_failures(snapshots: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Count failing rows per snapshot and rule. Each rule is a predicate that is true on failure."""
    failure_counts = [
        count_if(condition).alias(rule_name) for rule_name, condition in rules.items()
    ]
    return (
        snapshots.groupBy("run_date")
        .agg(count("*").alias("checked_rows"), *failure_counts)
        .unpivot(["run_date", "checked_rows"], list(rules), "rule", "failed_rows")
        .select("run_date", "rule", "checked_rows", "failed_rows")
    )


def profile_columns(snapshots: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact statistics per snapshot and numeric column from its value counts."""
    return (
        snapshots.select("run_date", unpivot_columns(columns, value="double({c})"))
        .groupBy("run_date", "column_name", "value")
        .agg(count("*").alias("n"))
        .groupBy("run_date", "column_name")
        .agg(
            expr("sum(IF(value IS NULL, n, 0)) AS null_rows"),
            expr("sum(IF(value = 0, n, 0)) AS zero_rows"),
            expr("count(value) AS distinct_values"),
            expr("min(value) AS min_value"),
            expr("max(value) AS max_value"),
            expr(
                "sum(value * n) / sum(n) FILTER (WHERE value IS NOT NULL) AS mean_value"
            ),
        )
    )


def check_run_requests(requests: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the effective date, close date and ``status`` of each run request.

    The status is 'invalid', 'no_input', or compares the run date with the latest one previously
    requested: 'first_run', 'monthly_run', 'rerun' or 'out_of_order'. That running maximum is
    computed within each submission day and carried forward across days, so both broadcast tables
    have at most one row per calendar day.
    """
    snapshot_counts = snapshots.groupBy(col("run_date").alias("eff_dt")).agg(
        count("*").alias("_rows")
    )
    parsed_requests = (
        requests.withColumn("eff_dt", to_run_date(col("run_arg")))
        .join(broadcast(snapshot_counts), "eff_dt", "left")
        .selectExpr(
            "*",
            "date(submitted_at) AS _day",
            "IF(_rows > 0, eff_dt, NULL) AS _runnable",
        )
    )
    preceding_frame = (Window.unboundedPreceding, -1)
    prior_days_window = Window.orderBy("_day").rowsBetween(*preceding_frame)
    intraday_window = Window.partitionBy("_day").orderBy("submitted_at", "request_id")
    prior_days_max = (
        parsed_requests.groupBy("_day")
        .agg(F.max("_runnable").alias("_runnable"))
        .select("_day", F.max("_runnable").over(prior_days_window).alias("_carried"))
    )
    latest_run_date = greatest(
        "_carried",
        F.max("_runnable").over(intraday_window.rowsBetween(*preceding_frame)),
    )
    return (
        parsed_requests.join(broadcast(prior_days_max), "_day", "left")
        .withColumn("_latest", latest_run_date)
        .selectExpr(
            "request_id",
            "eff_dt",
            "date_sub(eff_dt, 1) AS close_dt",
            "IF(eff_dt IS NULL, NULL, coalesce(_rows, 0)) AS snapshot_rows",
            """CASE
                WHEN eff_dt IS NULL THEN 'invalid'
                WHEN _runnable IS NULL THEN 'no_input'
                WHEN _latest IS NULL THEN 'first_run'
                WHEN eff_dt > _latest THEN 'monthly_run'
                WHEN eff_dt = _latest THEN 'rerun'
                ELSE 'out_of_order'
            END AS status""",
        )
    )
