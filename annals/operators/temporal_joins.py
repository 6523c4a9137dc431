"""As-of and interval overlap joins that avoid a Cartesian product within each join key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, collect_set, expr, last, size

from annals.functions.rows import as_struct
from annals.operators.skew import HotKeys, lookup_join
from annals.workspace import materialize

Interval = tuple[str, str]

_STARTS_PER_CELL = 32


def as_of_join(
    facts: DataFrame,
    periods: DataFrame,
    keys: Sequence[str],
    as_of_date: Column,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Left join each fact to the period for its key that covers ``as_of_date``.

    A key's ``periods`` run from ``valid_from`` to ``valid_to`` and must not overlap. Facts and
    periods are unioned and sorted per key, and the latest period is forward-filled onto each fact.
    Facts with a hot key are salted across tasks, and the key's periods are replicated to each one.
    Pass ``hot`` if the facts are expensive to compute and their skew is known.
    """
    if hot is None:
        hot = HotKeys.of(facts, keys)
    value_columns = [
        c for c in periods.columns if c not in (*keys, "valid_from", "valid_to")
    ]
    period_starts = periods.select(
        *keys,
        col("valid_from").alias("_day"),
        as_struct(["valid_to", *value_columns]).alias("_period"),
    )
    running_window = (
        Window.partitionBy(*hot.columns)
        .orderBy("_day", col("_period").isNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        hot.scatter(facts)
        .withColumn("_day", as_of_date)
        .unionByName(hot.replicate(period_starts), allowMissingColumns=True)
        .withColumn("_latest", last("_period", ignorenulls=True).over(running_window))
        .filter("_period IS NULL")
        .withColumn("_covering", expr("IF(_day <= _latest.valid_to, _latest, NULL)"))
        .select(*facts.columns, *(col("_covering")[c].alias(c) for c in value_columns))
    )


def overlap_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_interval: Interval,
    right_interval: Interval,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join rows with the same key whose intervals overlap. Intervals must not be inverted.

    Each interval names its inclusive start and end columns. ``right`` is read twice, so materialize
    it if it is expensive. Keys with many right intervals are split into time buckets of a few start
    dates each, and rows are only compared within a bucket, so the cost scales with the output size.
    If there are no such keys, this is a plain equi-join with an overlap filter. ``hot`` lists the
    hot keys of the left side, which are detected by sampling if it is omitted.
    """
    if hot is None:
        hot = HotKeys.of(left, keys)
    (left_from, left_to), (right_from, right_to) = left_interval, right_interval
    bucket_boundaries = materialize(
        compute_time_bucket_boundaries(right, keys, right_from), "time_grids"
    )
    left = hot.scatter(left)
    right = hot.replicate(right)
    join_keys = hot.columns
    if not bucket_boundaries.isEmpty():
        # Overlapping intervals match exactly once, in the bucket b where the later one starts.
        # _spot is 2b if the left interval starts in bucket b, and 2b + 1 if it started earlier.
        # No bucket precedes bucket 0, so _spot = 1 never matches.
        left_bucket_key = "2 * (_first_cell + _step) + least(_step, 1)"
        right_bucket_key = (
            "IF(_step < 0, 2 * _first_cell + 1, 2 * (_first_cell + _step))"
        )
        left = _explode_time_buckets(
            lookup_join(left, bucket_boundaries, keys, hot=hot),
            left_interval,
            0,
            left_bucket_key,
        )
        right = _explode_time_buckets(
            lookup_join(right, bucket_boundaries, keys),
            right_interval,
            -1,
            right_bucket_key,
        )
        right = right.filter("_spot != 1")
        join_keys = [*join_keys, "_spot"]
    return (
        left.join(right, join_keys)
        .filter((col(left_from) <= col(right_to)) & (col(right_from) <= col(left_to)))
        .drop("_spot", hot.salt)
    )


def compute_time_bucket_boundaries(
    intervals: DataFrame, keys: Sequence[str], start_column: str
) -> DataFrame:
    """Return the bucket boundary dates (``_cuts``) for each key with many distinct start dates.

    Buckets are equal-frequency over the distinct start dates, regardless of how those cluster.
    The set collected per key is bounded by the number of calendar days.
    """
    boundaries_sql = f"filter(sort_array(_starts), (_, n) -> n > 0 AND n % {_STARTS_PER_CELL} = 0) AS _cuts"
    return (
        intervals.groupBy(*keys)
        .agg(collect_set(start_column).alias("_starts"))
        .filter(size("_starts") > _STARTS_PER_CELL)
        .select(*keys, expr(boundaries_sql))
    )


def _explode_time_buckets(
    df: DataFrame, interval: Interval, start_offset: int, bucket_key: str
) -> DataFrame:
    """Replicate each row per bucket offset, from ``start_offset`` to its interval's last bucket."""
    first_bucket, last_bucket = (
        f"size(filter(coalesce(_cuts, array()), _cut -> _cut <= {date_column}))"
        for date_column in interval
    )
    return (
        df.withColumn("_first_cell", expr(first_bucket))
        .withColumn(
            "_step",
            expr(f"explode(sequence({start_offset}, {last_bucket} - _first_cell))"),
        )
        .withColumn("_spot", expr(bucket_key))
        .drop("_cuts", "_first_cell", "_step")
    )
