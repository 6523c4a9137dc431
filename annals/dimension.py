"""The definition of an SCD Type 2 dimension."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql.types import DateType, StructField, StructType

VALIDITY_COLUMNS = ("eff_dt", "exp_dt")
EXTRACT_DATE_COLUMN = "date"

# Names reserved for the columns that jobs add. Temporary columns start with "_".
_RESERVED_COLUMN_PATTERN = re.compile(
    "run_date|as_of|valid_from|valid_to|before|offer|outcome|reason|effect"
    "|file_name|line|record_status|bad_column|_.*|.*[.`].*"
)


@dataclass(frozen=True)
class Dimension:
    """The schema, business key and tracked columns of an SCD Type 2 dimension.

    Attributes:
        schema: The history schema in stored order, including ``eff_dt`` and ``exp_dt``.
        keys: The business key columns.
        tracked: The columns in which a change closes the current version and opens a new one.
        stamp: The history column that stores a snapshot row's extract date (its ``date``),
            or None if snapshots have no extract date.
    """

    schema: StructType
    keys: tuple[str, ...]
    tracked: tuple[str, ...]
    stamp: str | None = None

    def __post_init__(self) -> None:
        if not self.keys or not self.tracked:
            raise ValueError(
                "a dimension needs at least one key and one tracked column"
            )
        missing = {*self.keys, *VALIDITY_COLUMNS, *self.stamps} - set(self.schema.names)
        if missing:
            raise ValueError(f"the history schema lacks {sorted(missing)}")
        for schema in (self.schema, self.snapshot_schema):
            names = [name.lower() for name in schema.names]
            invalid_names = {
                name
                for name in names
                if _RESERVED_COLUMN_PATTERN.fullmatch(name) or names.count(name) > 1
            }
            if invalid_names:
                raise ValueError(
                    f"rename the columns {sorted(invalid_names)}: a history cannot hold them"
                )
        untrackable = set(self.tracked) - set(self.attributes)
        if untrackable:
            raise ValueError(
                f"only attributes can be tracked, not {sorted(untrackable)}"
            )

    @classmethod
    def of(
        cls,
        columns: StructType,
        keys: Iterable[str],
        tracked: Iterable[str] | None = None,
        stamp: str | None = None,
    ) -> Dimension:
        """Create a dimension from an entity's columns. All attributes are tracked by default."""
        keys = tuple(keys)
        if tracked is None:
            tracked = (name for name in columns.names if name not in keys)
        date_fields = [
            StructField(name, DateType()) for name in (*VALIDITY_COLUMNS, stamp) if name
        ]
        return cls(StructType([*columns, *date_fields]), keys, tuple(tracked), stamp)

    @property
    def stamps(self) -> tuple[str, ...]:
        """The ``stamp`` column as a tuple (empty if unset), for unpacking into column lists."""
        return (self.stamp,) if self.stamp else ()

    @property
    def columns(self) -> tuple[str, ...]:
        """The entity's key and attribute columns."""
        return tuple(
            c for c in self.schema.names if c not in (*VALIDITY_COLUMNS, *self.stamps)
        )

    @property
    def attributes(self) -> tuple[str, ...]:
        """The entity's non-key columns."""
        return tuple(c for c in self.columns if c not in self.keys)

    @property
    def untracked(self) -> tuple[str, ...]:
        """The attributes that can change without opening a new version."""
        return tuple(c for c in self.attributes if c not in self.tracked)

    @property
    def snapshot_precedence(self) -> tuple[str, ...]:
        """The sort columns for deduplicating snapshot rows by key. The highest row is kept."""
        return (*self.stamps, *self.attributes)

    @property
    def version_precedence(self) -> tuple[str, ...]:
        """The sort columns for resolving overlapping versions. The highest takes precedence."""
        return (*VALIDITY_COLUMNS, *self.attributes, *self.stamps)

    @property
    def snapshot_schema(self) -> StructType:
        """The snapshot schema, with columns in delivery order."""
        extract_date_fields = (
            [StructField(EXTRACT_DATE_COLUMN, DateType())] if self.stamp else []
        )
        return StructType([self.schema[c] for c in self.columns] + extract_date_fields)

    def tracking(self, columns: Iterable[str]) -> Dimension:
        """Return a copy of this dimension that tracks the given columns instead."""
        return replace(self, tracked=tuple(columns))
