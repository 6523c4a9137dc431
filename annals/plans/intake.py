"""Persist parsed deliveries as ORC so that each file is parsed once and every line is traceable.

<intake>/lines/_usable=1    well-formed records, cast to the schema
<intake>/lines/_usable=0    headers, blank lines and malformed records, with their raw text
<intake>/ignored            well-formed records that merges skip: null keys and superseded rows
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    lower,
    regexp_replace,
    sort_array,
    split,
    when,
)
from pyspark.sql.types import StructType

from annals.dimension import Dimension
from annals.functions.rows import all_not_null
from annals.operators.dedupe import get_discarded_duplicates
from annals.operators.merge import with_extract_date
from annals.sources.deliveries import FAULTS, WELL_FORMED, DeliveryFormat, Landing
from annals.sources.files import Location, deterministic_name
from annals.sources.orc import write_orc_if_absent
from annals.sources.store import Store

_LINE_METADATA_SCHEMA = (
    "file_name STRING, line STRING, run_date DATE, record_status STRING, bad_column STRING,"
    " _entry STRUCT<name: STRING, size: BIGINT, modified: BIGINT>, _usable INT"
)


@dataclass(frozen=True)
class Intake:
    """An ingested delivery: its stored ``lines`` and the ``folder`` with its quarantined records."""

    run_date: date
    format: DeliveryFormat
    folder: Location
    lines: DataFrame

    def snapshot(self) -> DataFrame:
        """Return the well-formed records."""
        return self.lines.filter("_usable = 1").select(*self.format.schema.names)

    def malformed(self) -> DataFrame:
        """Return the records that failed to parse, with file name, error status and raw line."""
        records = self.lines.filter("_usable = 0").filter(
            col("record_status").isin(*FAULTS)
        )
        return records.select(
            "run_date", "file_name", "record_status", "bad_column", "line"
        )

    def line_counts(self) -> dict[str, int]:
        """Count lines by status. The counts sum to the total number of lines in the files."""
        return dict(self.lines.groupBy("record_status").count().collect())

    def objection(self) -> str | None:
        """Return the reason to reject the delivery, or ``None`` if it passes validation."""
        if self.snapshot().isEmpty():
            return "has no well-formed record"
        expected_columns = lit([name.lower() for name in self.format.schema.names])
        header_columns = split(
            lower(regexp_replace("line", '^\ufeff|"|(?<=,) +', "")), ","
        )
        is_reordered = (sort_array(header_columns) == sort_array(expected_columns)) & (
            header_columns != expected_columns
        )
        headers = self.lines.filter("_usable = 0 AND record_status = 'header'")
        if not headers.filter(is_reordered).isEmpty():
            return "has a header that lists the columns in another order"
        return None

    def set_aside_ignored(self, dimension: Dimension) -> None:
        """Quarantine the 'missing_key' and 'superseded' records that merges skip. Idempotent."""

        def build_ignored_records() -> DataFrame:
            well_formed_df = self.lines.filter("_usable = 1")
            records = with_extract_date(
                well_formed_df.select(*self.format.schema.names, "file_name"), dimension
            )
            has_key = all_not_null(dimension.keys)
            superseded_df = get_discarded_duplicates(
                records.filter(has_key), dimension.keys, dimension.snapshot_precedence
            )
            reason = when(has_key, "superseded").otherwise("missing_key")
            return superseded_df.unionByName(records.filter(~has_key)).withColumn(
                "reason", reason
            )

        write_orc_if_absent(build_ignored_records, self.folder / "ignored")

    def ignored(self) -> DataFrame:
        """Read the records written by ``set_aside_ignored``."""
        return self.folder.spark.read.orc(str(self.folder / "ignored"))


def take_in(landing: Landing, store: Store, run_date: date) -> Intake:
    """Parse a delivery into the store's intake, unless the same files were already ingested."""
    folder = intake_folder(landing, store, run_date)
    write_lines(landing.records([run_date]), folder / "lines")
    return Intake(
        run_date, landing.format, folder, read_lines(folder / "lines", landing.format)
    )


def intake_folder(landing: Landing, store: Store, run_date: date) -> Location:
    """Return the intake folder for a delivery's current files. A redelivery gets a new folder."""
    fingerprint_inputs = landing.format, landing.deliveries().get(run_date)
    return (
        store.root
        / "intake"
        / deterministic_name(f"{run_date:%Y%m%d}", fingerprint_inputs)
    )


def write_lines(records: DataFrame, folder: Location) -> None:
    """Write parsed lines unless already written, dropping the raw text of well-formed records."""
    raw_line = expr(f"IF({WELL_FORMED}, NULL, line)")
    usable_flag = expr(f"int({WELL_FORMED})")
    output_df = records.withColumns({"line": raw_line, "_usable": usable_flag})
    write_orc_if_absent(lambda: output_df, folder, ["_usable"])


def read_lines(folder: Location, delivery_format: DeliveryFormat) -> DataFrame:
    """Read the parsed lines stored in a folder or in its ``_batch=<number>`` partitions."""
    schema = StructType(
        [*delivery_format.schema, *StructType.fromDDL(_LINE_METADATA_SCHEMA)]
    )
    return folder.spark.read.schema(schema).orc(str(folder))
