"""Row-wise expressions over multiple columns.

Each expression is passed to Spark as a single SQL fragment. Building it column by column would
cost one JVM call per operand, which dominates planning time on wide tables.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_remove, explode, expr, inline, size
from pyspark.sql.types import StructType


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def format_columns(columns: Iterable[str], template: str) -> list[str]:
    """Render ``template`` as one SQL fragment per column.

    ``{c}`` expands to the quoted identifier and ``{name}`` to the name as a string literal.
    """
    return [template.format(c=quoted(column), name=repr(column)) for column in columns]


def format_column_list(columns: Iterable[str], template: str = "{c}") -> str:
    """Join the fragments from ``format_columns`` with commas."""
    return ", ".join(format_columns(columns, template))


def as_struct(columns: Iterable[str]) -> Column:
    """Combine the columns into a struct. Structs sort field by field, with nulls lowest."""
    return expr(f"struct({format_column_list(columns)})")


def all_of(columns: Iterable[str], template: str) -> Column:
    """Check whether every column satisfies the predicate ``template``."""
    return expr(" AND ".join(format_columns(columns, f"({template})")))


def any_of(columns: Iterable[str], template: str) -> Column:
    """Check whether any column satisfies the predicate ``template``."""
    return expr(" OR ".join(format_columns(columns, f"({template})")))


def count_matching(columns: Iterable[str], template: str) -> Column:
    """Count the columns that satisfy the predicate ``template``."""
    return size(array_remove(array_of(columns, f"({template}) IS TRUE"), False))


def array_of(columns: Iterable[str], template: str) -> Column:
    """Build an array by evaluating ``template`` for each column."""
    return expr(f"array({format_column_list(columns, template)})")


def unpivot_columns(columns: Iterable[str], **templates: str) -> Column:
    """Generate one row per column, with ``column_name`` and a field for each template."""
    fields = ", ".join(
        f"{template} AS {field}" for field, template in templates.items()
    )
    return inline(array_of(columns, f"struct({{name}} AS column_name, {fields})"))


def all_not_null(columns: Iterable[str]) -> Column:
    """Check whether all of the columns are non-null."""
    return all_of(columns, "{c} IS NOT NULL")


def null_safe_equals(struct_column: str, columns: Iterable[str]) -> Column:
    """Check whether the struct is non-null and matches the row on ``columns``, using ``<=>``."""
    return all_not_null([struct_column]) & all_of(
        columns, f"{{c}} <=> {struct_column}.{{c}}"
    )


def filter_not_null_without_pushdown(df: DataFrame, column: str) -> DataFrame:
    """Drop rows where an expensive computed column is null, evaluating it only once.

    Predicate pushdown would move a plain filter below the projection and evaluate the expression
    twice. Spark cannot push the filter through a generator.
    """
    return df.withColumn(column, explode(array(column))).filter(all_not_null([column]))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of ``schema`` by name to avoid positional mismatches."""
    source_types = dict(df.dtypes)
    missing = [name for name in schema.names if name not in source_types]
    if missing:
        raise ValueError(f"the rows lack the columns {missing}")

    # Skip redundant casts: each adds an alias, and each alias under a multi-column filter
    # doubles the constraints that the optimizer infers from it.
    def cast_if_needed(name: str, type_name: str) -> str:
        if source_types[name] == type_name:
            return quoted(name)
        return f"CAST({quoted(name)} AS {type_name}) AS {quoted(name)}"

    return df.selectExpr(
        *(cast_if_needed(field.name, field.dataType.simpleString()) for field in schema)
    )
