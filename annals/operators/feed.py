"""Build histories from a change data capture (CDC) feed instead of full snapshots.

A feed has the entity's columns after each change (the post-image), plus ``change_id``,
``changed_at`` and ``op``, where 'D' is a delete and anything else is an upsert. Rows with the same
``change_id`` are duplicates. A key's changes are ordered by ``changed_at``, then ``change_id``;
changes with a null key are ignored.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_sub,
    explode,
    expr,
    lag,
    lead,
    lit,
    map_from_arrays,
    size,
    when,
)

from annals.dimension import EXTRACT_DATE_COLUMN, Dimension
from annals.functions.dates import OPEN_END, date_array, day_before, start_of_day
from annals.functions.rows import (
    conform_to_schema,
    all_not_null,
    as_struct,
    null_safe_equals,
)
from annals.operators.dedupe import top_row_per_key
from annals.operators.merge import initial_history, merge_versions
from annals.operators.sequences import SLICE_COLUMN, assign_range_slices, with_neighbour
from annals.operators.skew import HotKeys, repartition_unless_skewed
from annals.operators.snapshots import deduplicate_snapshots, run_dates
from annals.operators.timeline import version_window

CHANGE_ORDER_COLUMNS = ("changed_at", "change_id")


def is_delete() -> Column:
    """Return a predicate that matches delete operations."""
    return expr("op = 'D'")


def get_latest_changes(
    changes: DataFrame, dimension: Dimension, per: Sequence[str] = ()
) -> DataFrame:
    """Return the latest change, including deletes, for each key and optional ``per`` columns."""
    latest = top_row_per_key(
        changes.filter(all_not_null(dimension.keys)),
        [*dimension.keys, *per],
        CHANGE_ORDER_COLUMNS,
    )
    return latest.select(*dimension.columns, *per, *CHANGE_ORDER_COLUMNS, "op")


def build_daily_history(changes: DataFrame, dimension: Dimension) -> DataFrame:
    """Build a history at daily grain from the latest change per key and day."""
    keys = dimension.keys
    window = version_window(keys)
    end_date = coalesce(date_sub(lead("eff_dt").over(window), 1), lit(OPEN_END))
    dated_changes = repartition_unless_skewed(
        changes.filter(all_not_null(keys)), keys
    ).withColumn("eff_dt", _change_day())
    versions = (
        get_latest_changes(dated_changes, dimension, per=["eff_dt"])
        .withColumn("before", lag(_comparison_struct(dimension)).over(window))
        .filter(_is_effective_change(dimension))
        .withColumns(
            {
                "exp_dt": end_date,
                **{column: col("eff_dt") for column in dimension.stamps},
            }
        )
        .filter(~is_delete())
    )
    return conform_to_schema(versions, dimension.schema)


def with_validity(
    changes: DataFrame, dimension: Dimension, hot_keys: HotKeys
) -> DataFrame:
    """Add an ``effective`` flag and an exclusive end timestamp, ``valid_to``, to each change.

    A change is effective unless it repeats the previous change's tracked values, and it is valid
    until the key's next effective change. Duplicates are dropped. At timestamp grain the number of
    changes per key is unbounded, so the changes of ``hot_keys`` are processed in range slices.
    """

    def add_validity_columns(df: DataFrame) -> DataFrame:
        df = with_neighbour(
            df,
            dimension.keys,
            CHANGE_ORDER_COLUMNS,
            "before",
            _comparison_struct(dimension),
        )
        deduplicated = df.filter("change_id IS DISTINCT FROM before.change_id")
        flagged = deduplicated.withColumn(
            "effective", _is_effective_change(dimension)
        ).drop("before")
        valid_from = expr("IF(effective, changed_at, NULL)")
        return with_neighbour(
            flagged,
            dimension.keys,
            CHANGE_ORDER_COLUMNS,
            "valid_to",
            valid_from,
            following=True,
        )

    regular_rows, hot_rows = hot_keys.split(changes)
    result = add_validity_columns(regular_rows.repartition(*dimension.keys))
    if not hot_keys:
        return result
    # Deduplicate first, since duplicates would all land in the same slice.
    slices = assign_range_slices(
        hot_rows.distinct(), dimension.keys, CHANGE_ORDER_COLUMNS
    )
    return result.unionByName(add_validity_columns(slices).drop(SLICE_COLUMN))


def merge_changes(
    history: DataFrame, changes: DataFrame, dimension: Dimension, run_date: date
) -> DataFrame:
    """Merge each key's latest change into the history, leaving other keys unchanged."""
    latest = get_latest_changes(changes, dimension).withColumn(
        EXTRACT_DATE_COLUMN, _change_day()
    )
    end_date = when(is_delete(), day_before(run_date)).otherwise(OPEN_END)
    incoming = initial_history(latest, dimension, run_date, end_date)
    return merge_versions(
        history, incoming, dimension, run_date, close_missing=False, one_per_key=True
    )


def get_bitemporal_state(
    changes: DataFrame,
    dimension: Dimension,
    columns: Sequence[str],
    valid_before: date,
    known_on: Sequence[date],
) -> DataFrame:
    """Return entity state at the start of ``valid_before``, as known on each ``known_on`` date.

    A change is known if its ``received_at`` (system time) is before the start of that date. All
    dates are computed in a single aggregation.
    """
    known_dates = sorted(set(known_on))
    change = as_struct([*CHANGE_ORDER_COLUMNS, "op", *columns])
    received_at = col("received_at")
    latest_known = [
        F.max(when(received_at < start_of_day(day), change)) for day in known_dates
    ]
    return (
        changes.filter(all_not_null(dimension.keys))
        .filter(
            (col("changed_at") < start_of_day(valid_before))
            & (received_at < start_of_day(known_dates[-1]))
        )
        .groupBy(*dimension.keys)
        .agg(
            map_from_arrays(date_array(known_dates), array(*latest_known)).alias(
                "_known"
            )
        )
        .select(*dimension.keys, explode("_known").alias("known_on", "_change"))
        .select("known_on", *dimension.keys, "_change.*")
        .filter(~is_delete())
        .select("known_on", *dimension.keys, "change_id", "changed_at", *columns)
    )


def find_snapshot_mismatches(
    changes: DataFrame, snapshots: DataFrame, dimension: Dimension
) -> DataFrame:
    """Find keys whose latest change as of each run doesn't match that run's snapshot."""
    keys = dimension.keys
    snapshot_dates = run_dates(snapshots)
    run_index = size(
        F.filter(date_array(snapshot_dates), lambda run_date: run_date < _change_day())
    )
    next_change_run_index = lead("_run", 1, len(snapshot_dates)).over(
        Window.partitionBy(*keys).orderBy("_run")
    )
    dates_to_check = F.slice(
        date_array(snapshot_dates), col("_run") + 1, expr("_next_run - _run")
    )

    indexed_changes = changes.filter(all_not_null(keys)).withColumn("_run", run_index)
    expected = (
        top_row_per_key(indexed_changes, [*keys, "_run"], CHANGE_ORDER_COLUMNS)
        .withColumn("_next_run", next_change_run_index)
        .withColumn("run_date", explode(dates_to_check))
    )
    snapshot_rows = deduplicate_snapshots(
        snapshots, dimension, dimension.tracked
    ).select(*keys, "run_date", as_struct(dimension.tracked).alias("delivered"))
    in_snapshot = all_not_null(["delivered"])
    issue = (
        when(is_delete(), when(in_snapshot, "deleted_but_present"))
        .when(~in_snapshot, "missing_in_snapshot")
        .when(~null_safe_equals("delivered", dimension.tracked), "values_differ")
    )
    return (
        expected.join(snapshot_rows, [*keys, "run_date"], "left")
        .select("run_date", *keys, issue.alias("issue"), "change_id")
        .filter("issue IS NOT NULL")
    )


def _change_day() -> Column:
    return col("changed_at").cast("date")


def _comparison_struct(dimension: Dimension) -> Column:
    return as_struct(["change_id", "op", *dimension.tracked])


def _is_effective_change(dimension: Dimension) -> Column:
    return expr("op = 'D' OR before.op <=> 'D'") | ~null_safe_equals(
        "before", dimension.tracked
    )
