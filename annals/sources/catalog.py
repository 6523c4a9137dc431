"""An ORC store that exposes its current state as a catalog table or view."""

import json
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from annals.functions.rows import (
    conform_to_schema,
    format_column_list,
    quoted,
    text_literal,
)
from annals.sources.files import Location
from annals.sources.store import State, Store

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class CatalogStore(Store):
    """A ``Store`` that keeps the catalog entry ``name`` pointing at the current state.

    Spark cannot overwrite a table that the same job reads, and inserts by position. Repointing the
    entry avoids both problems and keeps the old data available until the new data is fully written.

    For an unpartitioned store, ``name`` is an external table whose location is updated. A partitioned
    state spans many folders, and the catalog can't relocate multiple partitions atomically, so they
    are registered in the external table ``<name>_parts`` and ``name`` is a view of the current ones.
    In both cases, a single statement switches all readers to the new state.
    """

    def __init__(self, spark: SparkSession, name: str, root: str, **options) -> None:
        # The catalog would resolve a relative path against its warehouse directory.
        super().__init__(spark, Location(spark, root).absolute(), **options)
        self.name = name
        self._identifier, self._parts = (
            ".".join(map(quoted, full_name.split(".")))
            for full_name in (name, f"{name}_parts")
        )
        self._partition_by = (
            self._partition_by or self.current and self.current.partition_by
        )
        if self.current:
            self._check_layout(self.current.partition_by)
            # A job may have crashed between writing the ledger and updating the catalog entry.
            self._announce(self.current)
        elif self._exists():
            self._check_storage()

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if self._exists():
            return
        (self.root / "empty").make_folder()
        if self._partition_by:
            self._create_parts(schema)
            self._show_parts(schema, ())
        else:
            path = str(self.root / "empty")
            self.spark.catalog.createTable(
                self.name, path, "orc", schema, compression="snappy"
            )

    def location(self) -> str:
        """Return the table's location. Pass it to ``adopt`` if other jobs populated the table."""
        return self._description()["location"]

    def read(self, state: State | None = None) -> DataFrame:
        """Read the given state, or the catalog table by default."""
        return (
            self.spark.table(self.name)
            if state in (None, self.current)
            else super().read(state)
        )

    def stage(self, df: DataFrame, run_date: date | None = None, **options) -> State:
        """Stage the next state in the table's column order and types, matching columns by name."""
        self._check_layout(options.get("partition_by") or self._partition_by)
        if options.get("beside") and not self._partition_by:
            raise ValueError(
                f"each state of the unpartitioned table {self.name} is one folder"
            )
        if self._exists():
            schema = self.read().schema
            extra_columns = [
                column for column in df.columns if column not in schema.names
            ]
            if extra_columns:
                raise ValueError(
                    f"the table {self.name} lacks the columns {extra_columns}"
                )
            df = conform_to_schema(df, schema)
        return super().stage(df, run_date, **options)

    def adopt(
        self,
        path: str,
        run_date: date,
        file_format: str = "orc",
        schema: StructType | None = None,
    ) -> State:
        """Register an existing ORC folder, such as the table's current ``location``, as a state."""
        if file_format != "orc":
            raise ValueError(
                f"the table {self.name} is stored as ORC, not as {file_format}"
            )
        self._check_layout(None)
        return super().adopt(path, run_date, file_format, schema)

    def _announce(self, state: State) -> None:
        self.create(state.schema)
        if self._partition_by:
            self._add_parts(state)
            self._show_parts(state.schema, state.folders)
            return
        (path,) = self.paths(state)
        self.spark.sql(
            f"ALTER TABLE {self._identifier} SET LOCATION {text_literal(path)}"
        )
        self.spark.catalog.refreshTable(self.name)

    def _create_parts(self, schema: StructType) -> None:
        columns = ", ".join(
            f"{quoted(f.name)} {f.dataType.simpleString()}" for f in schema
        )
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self._parts} ({columns}, _folder STRING)
            USING orc OPTIONS (compression 'snappy')
            PARTITIONED BY ({quoted(self._partition_by)}, _folder)
            LOCATION {text_literal(str(self.root / "empty"))}"""
        )

    def _add_parts(self, state: State) -> None:
        """Register the state's partitions. The view does not expose them until it is updated."""

        def partition_clause(folder: str, path: str) -> str:
            value = unquote(folder.rpartition("=")[2])
            value = "NULL" if value == _NULL_PARTITION else text_literal(value)
            spec = f"{quoted(self._partition_by)} = {value}, _folder = {text_literal(folder)}"
            return f"PARTITION ({spec}) LOCATION {text_literal(path)}"

        if partitions := " ".join(
            map(partition_clause, state.folders, self.paths(state))
        ):
            self.spark.sql(f"ALTER TABLE {self._parts} ADD IF NOT EXISTS {partitions}")

    def _show_parts(self, schema: StructType, folders: tuple[str, ...]) -> None:
        folder_list = ", ".join(map(text_literal, folders or [""]))
        self.spark.sql(
            f"""{"ALTER" if self._exists() else "CREATE"} VIEW {self._identifier}
            AS SELECT {format_column_list(schema.names)} FROM {self._parts} WHERE _folder IN ({folder_list})"""
        )

    def _exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def _description(self) -> dict:
        return json.loads(
            self.spark.sql(f"DESC EXTENDED {self._identifier} AS JSON").first()[0]
        )

    def _check_layout(self, partition_by: str | None) -> None:
        if partition_by != self._partition_by:
            raise ValueError(
                f"all states of {self.name} must be partitioned in the same way"
            )

    def _check_storage(self) -> None:
        """Raise if the existing catalog entry is incompatible with the store's format or layout."""
        table = self._description()
        if self._partition_by:
            if table["type"] != "VIEW" or self._parts not in table["view_text"]:
                raise ValueError(
                    f"{self.name} is taken; a partitioned history needs a new name"
                )
            return
        is_orc = (
            "orc" in f"{table.get('provider')} {table.get('serde_library')}".lower()
        )
        if not is_orc or table.get("partition_columns") or table.get("bucket_columns"):
            raise ValueError(
                f"{self.name} is not an ORC table without partitions and buckets"
            )
