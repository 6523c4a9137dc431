"""CSV extracts for downstream tools, written to round-trip without data loss.

Quoting follows RFC 4180: a quote inside a field is doubled, and a backslash is a literal character.
The only thing not preserved is the distinction between an empty string and null.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_extract(df: DataFrame, folder: str, rows_per_file: int = 2_000_000) -> None:
    """Write a new folder of CSV files with headers.

    Values may contain line breaks, so the files are not splittable. ``rows_per_file`` keeps each
    one small enough for a single task.
    """
    df.write.options(
        **_CSV_OPTIONS, quoteAll="true", maxRecordsPerFile=rows_per_file
    ).csv(folder)


def read_extract(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a CSV extract written by ``write_extract``."""
    return spark.read.options(**_CSV_OPTIONS, multiLine="true", mode="FAILFAST").csv(
        folder, schema
    )
