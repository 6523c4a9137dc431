"""Helpers for order-independent row comparison, and a small dimension for handwritten test data."""

import math
from collections import Counter
from collections.abc import Iterable
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from annals import Dimension, Store
from annals.sources.tables import SCHEMAS, table_path

# Snapshot rows are (id, label, balance). Versions add (eff_dt, exp_dt).
ACCOUNTS = Dimension.of(
    StructType().add("id", "string").add("label", "string").add("balance", "integer"),
    keys=["id"],
    tracked=["balance"],
)

JAN, FEB, MAR, APR = (date(2020, month, 10) for month in range(1, 5))
# Expiration dates of the versions closed by the February to April runs.
FEB_9, MAR_9, APR_9 = (date(2020, month, 9) for month in range(2, 5))


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a local Arrow table to avoid starting Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def snapshot(spark: SparkSession, *rows: tuple) -> DataFrame:
    return make_df(spark, rows, ACCOUNTS.snapshot_schema)


def make_history(spark: SparkSession, *rows: tuple) -> DataFrame:
    return make_df(spark, rows, ACCOUNTS.schema)


def archive(spark: SparkSession, snapshots: dict[date, list[tuple]]) -> DataFrame:
    rows = [
        (*row, run_date)
        for run_date, snapshot_rows in snapshots.items()
        for row in snapshot_rows
    ]
    return make_df(spark, rows, ACCOUNTS.snapshot_schema.add("run_date", "date"))


def changes(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Build a CDC feed of (change_id, op, changed_at, id, label, balance) with no ingestion lag."""
    schema = StructType.fromDDL("change_id BIGINT, op STRING, changed_at TIMESTAMP_NTZ")
    feed_df = make_df(spark, rows, StructType([*schema, *ACCOUNTS.snapshot_schema]))
    return feed_df.selectExpr("*", "changed_at AS received_at")


def reopen_store(store: Store, **options) -> Store:
    """Open a new Store at the same root, as a new job would."""
    return Store(store.spark, str(store.root), **options)


def data_files(store: Store) -> list[Path]:
    """List the ORC files in a local store's current state."""
    directories = (
        Path(path.removeprefix("file:")) for path in store.paths(store.current)
    )
    return [file for directory in directories for file in directory.glob("*.orc")]


def bag(rows: DataFrame | pa.Table | Iterable[tuple]) -> Counter:
    """Return rows as a multiset. NaNs compare equal; floats are rounded to 10 significant digits."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    """Run a SQL query in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    expected_table = run_duckdb_query(data_dir, sql)
    assert sorted(result_df.columns) == sorted(expected_table.column_names)
    actual = bag(result_df)
    expected = bag(expected_table.select(result_df.columns))
    unexpected = actual - expected
    missing = expected - actual
    assert (
        actual == expected
    ), f"surplus {unexpected.most_common(3)}, missing {missing.most_common(3)}"


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _normalize_value(value: object) -> object:
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.10g}")
    return value
