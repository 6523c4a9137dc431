"""Compare consecutive snapshots in an archive, for all runs in a single pass.

An archive contains full snapshots identified by ``run_date``. It is first deduplicated by key and
run date, so each window partition has at most one row per run date, even for hot keys.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_except,
    array_position,
    coalesce,
    col,
    count_if,
    create_map,
    date_sub,
    explode,
    expr,
    get,
    lag,
    lead,
    lit,
    pmod,
    regexp_extract_all,
    when,
    xxhash64,
)

from annals.dimension import Dimension
from annals.functions.dates import OPEN_END, date_array
from annals.functions.rows import (
    conform_to_schema,
    all_not_null,
    as_struct,
    unpivot_columns,
    null_safe_equals,
)
from annals.operators.dedupe import prune_order_columns, top_row_per_key
from annals.operators.merge import with_extract_date
from annals.operators.skew import repartition_unless_skewed


def run_dates(snapshots: DataFrame) -> list[date]:
    """Return the archive's distinct run dates in ascending order."""
    return sorted(
        row.run_date for row in snapshots.select("run_date").distinct().collect()
    )


def snapshot_at(snapshots: DataFrame, run_date: date) -> DataFrame:
    """Return the snapshot for ``run_date``."""
    return snapshots.filter(col("run_date") == run_date).drop("run_date")


def deduplicate_snapshots(
    snapshots: DataFrame, dimension: Dimension, columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` of one row per key and run date, using the same precedence as a merge."""
    grain = [*dimension.keys, "run_date"]
    precedence = prune_order_columns(dimension.snapshot_precedence, columns)
    keyed_df = repartition_unless_skewed(
        with_extract_date(snapshots, dimension).filter(all_not_null(dimension.keys)),
        dimension.keys,
    )
    return top_row_per_key(keyed_df, grain, precedence).select(*grain, *columns)


def transitions(
    snapshots: DataFrame,
    dimension: Dimension,
    columns: Sequence[str],
    runs: Sequence[date],
) -> DataFrame:
    """Deduplicate the snapshots and compare each row with the adjacent ``runs``.

    Adds ``before``, the key's values in the previous run if it was present then; ``seen_before``,
    whether it was present in any earlier run; and ``gone_on``, the next run if it lacks the key.
    """
    calendar = date_array(runs)
    next_run_date = get(calendar, array_position(calendar, col("run_date")).cast("int"))
    key_window = Window.partitionBy(*dimension.keys).orderBy("run_date")
    expected_run_date = lag("_next_run").over(key_window)
    is_in_next_run = lead("run_date").over(key_window).eqNullSafe(col("_next_run"))
    previous_values = lag(as_struct(columns)).over(key_window)
    return (
        deduplicate_snapshots(snapshots, dimension, columns)
        .withColumn("_next_run", next_run_date)
        .select(
            "*",
            when(expected_run_date == col("run_date"), previous_values).alias("before"),
            expected_run_date.isNotNull().alias("seen_before"),
            when(~is_in_next_run, col("_next_run")).alias("gone_on"),
        )
        .drop("_next_run")
    )


def backfill(
    snapshots: DataFrame, dimension: Dimension, runs: Sequence[date] | None = None
) -> DataFrame:
    """Build the SCD2 history equivalent to merging the snapshots in order into an empty table."""
    runs = run_dates(snapshots) if runs is None else runs
    key_window = Window.partitionBy(*dimension.keys).orderBy("run_date")
    next_change_date = lead(expr("IF(_opens, run_date, gone_on)")).over(key_window)
    expiry_date = coalesce(
        date_sub(coalesce("gone_on", next_change_date), 1), lit(OPEN_END)
    )
    versions = (
        transitions(snapshots, dimension, dimension.snapshot_precedence, runs)
        .withColumn("_opens", ~null_safe_equals("before", dimension.tracked))
        .filter("_opens OR gone_on IS NOT NULL")
        .withColumns({"eff_dt": col("run_date"), "exp_dt": expiry_date})
        .filter("_opens")
    )
    return conform_to_schema(versions, dimension.schema)


def build_change_feed(snapshots: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the CDC inserts, updates and deletes (``op`` I, U, D) between consecutive snapshots."""
    events = expr("""inline(array(
            struct(run_date, CASE WHEN before IS NULL THEN 'I' WHEN NOT _same THEN 'U' END AS op),
            struct(gone_on AS run_date, 'D' AS op)
        ))""")
    return (
        transitions(snapshots, dimension, dimension.attributes, run_dates(snapshots))
        .withColumn("_same", null_safe_equals("before", dimension.tracked))
        .select(events, *dimension.columns)
        .filter(all_not_null(["run_date", "op"]))
    )


def change_class_counts(snapshots: DataFrame, dimension: Dimension) -> DataFrame:
    """Count the new, returned, changed, unchanged and missing users in each run."""
    runs = run_dates(snapshots)
    change_class = (
        when(null_safe_equals("before", dimension.tracked), "unchanged")
        .when(all_not_null(["before"]), "changed")
        .when(col("seen_before"), "returned")
        .otherwise("new")
    )
    events = (
        transitions(snapshots, dimension, dimension.tracked, runs)
        .withColumn("_arrival", change_class)
        .selectExpr(
            "stack(2, run_date, _arrival, gone_on, 'missing') AS (run_date, class)"
        )
        .filter("run_date IS NOT NULL")
    )
    classes = ("new", "returned", "changed", "unchanged", "missing")
    return _count_per_run(
        events, runs, {f"{c}_users": col("class") == c for c in classes}
    )


def changed_values(snapshots: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the old and new value for each run, key and numeric tracked column that changed."""
    unpivoted_values = unpivot_columns(
        dimension.tracked, old_value="double(before.{c})", new_value="double({c})"
    )
    return (
        transitions(snapshots, dimension, dimension.tracked, run_dates(snapshots))
        .filter(
            all_not_null(["before"]) & ~null_safe_equals("before", dimension.tracked)
        )
        .select("run_date", *dimension.keys, unpivoted_values)
        .filter("old_value IS DISTINCT FROM new_value")
    )


def tracked_set_impact(
    snapshots: DataFrame, dimension: Dimension, column_sets: Mapping[str, Sequence[str]]
) -> DataFrame:
    """For each run and named column set, count the retained users with a change in that set."""
    runs = run_dates(snapshots)
    compared_columns = sorted(
        {column for columns in column_sets.values() for column in columns}
    )
    retained_df = transitions(snapshots, dimension, compared_columns, runs).filter(
        all_not_null(["before"])
    )
    change_conditions = {
        name: ~null_safe_equals("before", columns)
        for name, columns in column_sets.items()
    }
    return (
        _count_per_run(
            retained_df, runs[1:], {"common_users": lit(True), **change_conditions}
        )
        .unpivot(
            ["run_date", "common_users"],
            list(column_sets),
            "column_set",
            "changed_users",
        )
        .select("run_date", "column_set", "common_users", "changed_users")
    )


def sampled_change_rate(
    snapshots: DataFrame, dimension: Dimension, sample_modulus: int = 10
) -> DataFrame:
    """Estimate the share of changed users per run from a sample of 1 in ``sample_modulus`` keys.

    Sampling by key hash selects the same users in every snapshot, and only their rows are shuffled.
    """
    runs = run_dates(snapshots)
    sample = snapshots.filter(pmod(xxhash64(*dimension.keys), lit(sample_modulus)) == 0)
    retained_df = transitions(sample, dimension, dimension.tracked, runs).filter(
        all_not_null(["before"])
    )
    conditions = {
        "sampled_users": lit(True),
        "changed": ~null_safe_equals("before", dimension.tracked),
    }
    return _count_per_run(retained_df, runs[1:], conditions).selectExpr(
        "run_date",
        "sampled_users",
        "try_divide(changed, sampled_users) AS changed_share",
    )


def listed_year_changes(
    snapshots: DataFrame, dimension: Dimension, column: str
) -> DataFrame:
    """Diff a space-separated list of years between runs, marking each 'granted' or 'revoked' year."""

    def extract_years(text: Column) -> Column:
        matches = regexp_extract_all(text, lit("(?<![^ ])[0-9]{4}(?![^ ])"), 0)
        return matches.cast("array<int>")

    old, new = col("before")[column], col(column)
    year_changes = create_map(
        lit("granted"),
        array_except(extract_years(new), extract_years(old)),
        lit("revoked"),
        array_except(extract_years(old), extract_years(new)),
    )
    return (
        transitions(snapshots, dimension, [column], run_dates(snapshots))
        .filter(old != new)
        .select(
            "run_date",
            *dimension.keys,
            explode(year_changes).alias("movement", "years"),
        )
        .select(
            "run_date",
            *dimension.keys,
            explode("years").alias(f"{column}_year"),
            "movement",
        )
    )


def _count_per_run(
    df: DataFrame, runs: Sequence[date], conditions: Mapping[str, Column]
) -> DataFrame:
    """Count the rows that match each condition per run. Runs with no rows get zero counts."""
    flags = df.select(
        "run_date", *(condition.alias(name) for name, condition in conditions.items())
    )
    calendar = df.sparkSession.tvf.explode(date_array(runs)).toDF("run_date")
    return (
        flags.unionByName(calendar, allowMissingColumns=True)
        .groupBy("run_date")
        .agg(*(count_if(name).alias(name) for name in conditions))
    )
