"""Parquet source tables. Explicit schemas avoid a schema inference job on every read."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from annals.profiles import FOLDER_PROFILES, PROFILES, profile_schema


def _schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


_CHANGE_SCHEMA = _schema(
    change_id=LongType(),
    op=StringType(),
    changed_at=TimestampNTZType(),
    received_at=TimestampNTZType(),
)

SCHEMAS = {
    "snapshot_lines": _schema(
        file_name=StringType(), line_no=LongType(), line=StringType()
    ),
    "folder_history": FOLDER_PROFILES.schema,
    "user_history": PROFILES.schema,
    "user_snapshots": profile_schema("date", "run_date"),
    "late_snapshots": profile_schema("date", "run_date"),
    "profile_changes": StructType(_CHANGE_SCHEMA.fields + profile_schema().fields),
    "reviews": _schema(
        review_id=LongType(),
        user_id=StringType(),
        business_id=LongType(),
        stars=IntegerType(),
        written_at=TimestampNTZType(),
    ),
    "account_links": _schema(
        link_id=LongType(), user_id=StringType(), other_user_id=StringType()
    ),
    "erasure_requests": _schema(
        erasure_id=LongType(), user_id=StringType(), requested_on=DateType()
    ),
    "run_requests": _schema(
        request_id=LongType(), submitted_at=TimestampNTZType(), run_arg=StringType()
    ),
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path to a table's Parquet file or folder."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table using its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )
