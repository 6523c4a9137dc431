"""Deduplicate rows by key and compare DataFrames as multisets."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit

from annals.functions.rows import format_column_list, as_struct
from annals.operators.skew import HotKeys, lookup_join, shuffle_partitions
from annals.workspace import materialize

_COPIES_PER_BLOCK = 100_000


def top_row_per_key(
    df: DataFrame, keys: Sequence[str], order_columns: Sequence[str]
) -> DataFrame:
    """Return the top row per key, sorted by ``order_columns`` descending with nulls last.

    Ties are broken arbitrarily. Spark applies the rank limit both before and after the shuffle, so
    each task shuffles only one row per key, regardless of skew.
    """
    return _with_row_number(df, keys, order_columns).filter("_place = 1").drop("_place")


def prune_order_columns(
    order_columns: Sequence[str], required_columns: Iterable[str]
) -> Sequence[str]:
    """Return the shortest prefix of ``order_columns`` that includes all ``required_columns``.

    Later columns only break ties between rows that match on all required columns, so they don't
    need to be read or shuffled.
    """
    return order_columns[
        : max(order_columns.index(column) for column in required_columns) + 1
    ]


def get_discarded_duplicates(
    df: DataFrame, keys: Sequence[str], order_columns: Sequence[str]
) -> DataFrame:
    """Return the rows that ``top_row_per_key`` drops, including exact duplicates of a top row.

    Duplicate keys are found from the key columns alone, and only their rows are ranked.
    """
    keyed = df.withColumn("_key", as_struct(keys))
    duplicate_keys = materialize(
        keyed.groupBy("_key").count().filter("count > 1"), "repeated_keys"
    )
    hot_keys = HotKeys.of(df, keys)
    regular_rows, hot_rows = hot_keys.split(
        lookup_join(keyed, duplicate_keys, ["_key"], "left_semi").drop("_key")
    )
    ranked = _with_row_number(regular_rows.repartition(*keys), keys, order_columns)
    discarded = ranked.filter("_place > 1").drop("_place")
    if not hot_keys:
        return discarded
    # Ranking a hot key's rows would run in a single task. Its top row is cheap to find and subtract.
    hot_discarded = multiset_diff(
        hot_rows, top_row_per_key(hot_rows, keys, order_columns)
    )
    return discarded.unionByName(hot_discarded.drop("effect"))


def row_count_deltas(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return each row whose count differs between two DataFrames, with the delta as ``_gain``.

    If an input has a ``_copies`` column, each of its rows is counted that many times.
    """

    def with_signed_count(df: DataFrame, sign: int) -> DataFrame:
        copy_count = col("_copies") if "_copies" in df.columns else lit(1)
        return df.withColumn("_gain", sign * copy_count).drop("_copies")

    combined = with_signed_count(old, -1).unionByName(with_signed_count(new, 1))
    data_columns = combined.drop("_gain").columns
    return (
        combined.groupBy(*data_columns)
        .agg(F.sum("_gain").alias("_gain"))
        .filter("_gain != 0")
    )


def diff_with_counts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return ``row_count_deltas`` as an ``effect`` ('removed' or 'added') and a ``_copies`` count."""
    return (
        row_count_deltas(old, new)
        .selectExpr(
            "*", "IF(_gain < 0, 'removed', 'added') AS effect", "abs(_gain) AS _copies"
        )
        .drop("_gain")
    )


def multiset_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the symmetric difference, counting duplicates, with ``effect`` 'removed' or 'added'."""
    return expand_copies(diff_with_counts(old, new))


def expand_copies(row_counts: DataFrame) -> DataFrame:
    """Replicate each row ``_copies`` times.

    The copies are split into blocks and shuffled, so that no single task expands a high-count row.
    """
    block_starts = expr(f"explode(sequence(1, _copies, {_COPIES_PER_BLOCK}))")
    copy_indices = expr(
        f"sequence(_first, least(_first + {_COPIES_PER_BLOCK} - 1, _copies))"
    )
    blocks = row_counts.withColumn("_first", block_starts)
    return (
        blocks.repartition(
            shuffle_partitions(row_counts.sparkSession), as_struct(blocks.columns)
        )
        .withColumn("_copy", explode(copy_indices))
        .drop("_copies", "_first", "_copy")
    )


def _with_row_number(
    df: DataFrame, keys: Sequence[str], order_columns: Sequence[str]
) -> DataFrame:
    window_spec = f"PARTITION BY {format_column_list(keys)} ORDER BY {format_column_list(order_columns, '{c} DESC')}"
    return df.selectExpr("*", f"row_number() OVER ({window_spec}) AS _place")
