"""Helpers to materialize intermediate tables and add columns to DataFrames of any schema."""

from collections.abc import Callable, Mapping
from contextvars import copy_context

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from annals.operators.skew import lookup_join
from annals.session import preferring
from annals.workspace import materialize, passing_tables

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` in the shared directory and clean up its shuffle files immediately."""
    with preferring(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(rows, purpose)


def materialize_with_cleanup(
    compute: Callable[[], DataFrame], purpose: str
) -> DataFrame:
    """Materialize the result of ``compute`` and delete the intermediate tables it created."""
    outer_context = copy_context()
    with passing_tables():
        return outer_context.run(stored, compute(), purpose)


def unused_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a temporary column name that doesn't collide with any column in ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Compute a struct once per row, and add its fields as columns."""
    struct_col = unused_column_name(rows, "fields")
    with_struct = rows.withColumn(struct_col, struct)
    fields = with_struct.schema[struct_col].dataType.names
    return with_struct.withColumns(
        {field: col(struct_col)[field] for field in fields}
    ).drop(struct_col)


def enrich_from_lookup(
    rows: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join ``rows`` to ``lookup_df`` on ``join_key`` and add ``build_columns(match)``.

    ``lookup_df`` must be unique on its ``key`` column. ``match`` is the matching lookup row as a
    struct, or null if there is none. Join keys in ``rows`` need not be unique.
    """
    key_col = unused_column_name(rows, "key")
    match_col = unused_column_name(rows, "fact")
    value_struct = F.struct(*lookup_df.drop("key").columns)
    lookup = lookup_df.select(col("key").alias(key_col), value_struct.alias(match_col))
    joined = lookup_join(rows.withColumn(key_col, join_key), lookup, [key_col])
    return joined.withColumns(dict(build_columns(col(match_col)))).drop(
        key_col, match_col
    )


def collect_at_most(rows: DataFrame, max_rows: int, description: str) -> list:
    """Collect all rows to the driver, raising ``ValueError`` if there are more than ``max_rows``."""
    collected = rows.limit(max_rows + 1).toArrow().to_pylist()
    if len(collected) > max_rows:
        raise ValueError(f"there are more than {max_rows} {description}")
    return collected
