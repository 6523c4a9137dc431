"""Versioned table storage backed by Snappy-compressed ORC folders.

    root/data/write=<id>/...        immutable data files from one write
    root/ledger/<sequence>.json     retained states; the latest file is authoritative

Each write is staged in its own folder and becomes current only when a new ledger file is committed
by an atomic rename. Readers therefore always see a complete state, a job can read the state it is
replacing, and partial output from a failed job is never visible.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, spark_partition_id, xxhash64
from pyspark.sql.types import StructType

from annals.functions.rows import as_struct
from annals.operators.skew import shuffle_partitions
from annals.sources.files import Location, unique_name
from annals.sources.orc import write_orc, write_orc_files

log = logging.getLogger(__name__)

_DATE_FIELDS = ("run_date", "runs_from")


@dataclass(frozen=True)
class State:
    """Metadata for one complete version of a table.

    Attributes:
        id: Unique identifier within the store.
        parent: ID of the state this one was derived from.
        run_date: Date of the latest run included in the state.
        schema: Table schema.
        folders: Data folders, relative to the store. States may share folders.
        partition_by: Partition column, if any.
        adopted_format: File format of external data. If set, ``folders`` holds an absolute path.
        marks: Key-value metadata for later jobs, inherited by child states.
        runs_from: Date of the first run since the parent, if only runs produced this state.
        runs: Type of each included run, keyed by date. Unaffected by state retention.
    """

    id: str
    parent: str | None
    run_date: date | None
    schema: StructType
    folders: tuple[str, ...]
    partition_by: str | None = None
    adopted_format: str | None = None
    marks: Mapping[str, str] = field(default_factory=dict)
    runs_from: date | None = None
    runs: Mapping[date, str] = field(default_factory=dict)

    @property
    def writes(self) -> int:
        """The number of distinct writes referenced by this state."""
        return len(set(map(_write_name, self.folders)))

    def only(self, values: Iterable[object]) -> State:
        """Return a copy of this state restricted to the given partition values."""
        partitions = {f"{self.partition_by}={value}" for value in values}
        return replace(
            self,
            folders=tuple(f for f in self.folders if _partition_name(f) in partitions),
        )

    def without(self, values: Iterable[object]) -> State:
        """Return a copy of this state excluding the given partition values."""
        excluded = set(self.only(values).folders)
        return replace(
            self, folders=tuple(f for f in self.folders if f not in excluded)
        )

    def to_json(self) -> dict:
        """Serialize the state to a ledger entry."""
        runs = {
            day.isoformat(): run_type for day, run_type in sorted(self.runs.items())
        }
        entry = vars(self) | {"schema": self.schema.jsonValue(), "runs": runs}
        return entry | {
            name: entry[name] and entry[name].isoformat() for name in _DATE_FIELDS
        }

    @classmethod
    def from_json(cls, entry: dict) -> State:
        """Deserialize a state from a ledger entry."""
        parsed = {
            **{
                name: entry[name] and date.fromisoformat(entry[name])
                for name in _DATE_FIELDS
            },
            "schema": StructType.fromJson(entry["schema"]),
            "folders": tuple(entry["folders"]),
            "runs": {
                date.fromisoformat(day): run_type
                for day, run_type in entry.get("runs", {}).items()
            },
        }
        return cls(**entry | parsed)


class Store:
    """A versioned table, with its published states loaded when the store is opened.

    Only one writer is supported at a time. If another writer commits first, the stale writer's
    commit fails with ``FileExistsError``.

    Args:
        spark: Spark session.
        root: Root folder of the store, created on the first write.
        retain: Number of states to retain, counting the current state and its nearest ancestors.
        files: Number of files per write, or the maximum per partition. If unset, the file count
            depends on the data size.
        partition_by: Partition column for all new states. Partitioning a history by ``exp_dt``
            lets runs avoid reading or rewriting closed versions.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        retain: int | None = None,
        files: int | None = None,
        partition_by: str | None = None,
    ) -> None:
        if retain is not None and retain < 1:
            raise ValueError("a store must retain at least its current state")
        self.spark = spark
        self.root = Location(spark, root)
        self.states: list[State] = []
        self.current: State | None = None
        self._retain = retain
        self._files = files
        self._partition_by = partition_by
        self._sequence = 0
        self._own_writes: set[str] = set()
        self._load_ledger()

    def state(self, state_id: str | None) -> State | None:
        """Return the retained state with the given ID, or None."""
        return next((state for state in self.states if state.id == state_id), None)

    def ancestry(self, state: State | None) -> Iterator[State]:
        """Yield the state and its retained ancestors, newest first."""
        while state:
            yield state
            state = self.state(state.parent)

    def published(self) -> State:
        """Return the current state, or raise ``LookupError`` if nothing has been published."""
        if self.current is None:
            raise LookupError(f"nothing has been published in {self.root}")
        return self.current

    def read(self, state: State | None = None) -> DataFrame:
        """Read a staged or published state, defaulting to the current one."""
        state = state or self.published()
        reader = self.spark.read.schema(state.schema).format(
            state.adopted_format or "orc"
        )
        if state.partition_by is None:
            return reader.load(self.paths(state))
        df = reader.option("basePath", str(self.root / "data")).load(self.paths(state))
        return df.select(*state.schema.names)

    def paths(self, state: State) -> list[str]:
        """Return the full paths of a state's data folders."""
        if state.adopted_format:
            return list(state.folders)
        return [str(self.root / "data" / folder) for folder in state.folders]

    def stage(
        self,
        df: DataFrame,
        run_date: date | None = None,
        *,
        parent: State | None = None,
        beside: State | None = None,
        partition_by: str | None = None,
        marks: Mapping[str, str] | None = None,
        runs_from: date | None = None,
        runs: Mapping[date, str] | None = None,
        files: int | None = None,
        clustered: bool = False,
        shares: Sequence[Column] = (),
    ) -> State:
        """Write the next state without making it visible to readers.

        Args:
            df: Data to write.
            run_date: Run date of the new state. Defaults to the parent's.
            parent: State the data was derived from. Defaults to the current state.
            beside: Existing state whose files are included in the new state without a rewrite.
            partition_by: Partition column. Defaults to the store's, then the parent's.
            marks: Key-value metadata. Defaults to the parent's.
            runs_from: Date of the first run applied to the parent to produce this data.
            runs: Runs included in the state. Defaults to the parent's.
            files: Number of output files. Defaults to the store's setting.
            clustered: Whether each task's rows already fall into few output partitions. If not,
                rows are shuffled by partition so tasks don't each write a file to every partition.
            shares: One predicate per output file; every row must match exactly one. Lets an
                unpartitioned write split rows into ``files`` files without a shuffle.
        """
        parent = parent or self.current
        partition_by = partition_by or self._partition_by
        if parent:
            run_date = run_date or parent.run_date
            partition_by = partition_by or parent.partition_by
            marks = parent.marks if marks is None else marks
            runs = parent.runs if runs is None else runs
        new_folders = self._write(df, partition_by, files, clustered, shares)
        return State(
            id=unique_name("state"),
            parent=parent and parent.id,
            run_date=run_date,
            schema=df.schema,
            folders=(*(beside.folders if beside else ()), *new_folders),
            partition_by=partition_by,
            marks=marks or {},
            runs_from=runs_from,
            runs=runs or {},
        )

    def commit(self, state: State) -> State:
        """Make a staged state the current one."""
        if self._retain is None:
            retained_states = [*self.states, state]
        else:
            retained_states = list(self.ancestry(state))[: self._retain][::-1]
        self._switch(retained_states, state)
        return state

    def publish(self, df: DataFrame, run_date: date | None = None, **options) -> State:
        """Stage and commit ``df`` as a new state."""
        return self.commit(self.stage(df, run_date, **options))

    def discard(self, staged_state: State) -> None:
        """Delete the files of an uncommitted state staged by this instance."""
        self._remove_own_writes(staged_state.folders)

    def adopt(
        self,
        path: str,
        run_date: date,
        file_format: str = "orc",
        schema: StructType | None = None,
    ) -> State:
        """Register external files as the initial state. They are never copied or modified."""
        if self.current:
            raise ValueError(f"{self.root} already holds a published state")
        schema = schema or self.spark.read.format(file_format).load(path).schema
        folders = (Location(self.spark, path).absolute(),)
        state = State(
            unique_name("state"), None, run_date, schema, folders, None, file_format
        )
        return self.commit(state)

    def roll_back(self) -> State:
        """Roll back to the current state's parent. The rolled-back state remains readable."""
        previous = self.state(self.published().parent)
        if previous is None:
            raise LookupError(f"{self.root} retains no state to go back to")
        self._switch(self.states, previous)
        return previous

    def rewrite(self, row_filter: Callable[[DataFrame], DataFrame]) -> None:
        """Replace every retained state with a filtered copy in a single commit."""
        folder_copies: dict[str, list[str]] = {}
        rewritten_states = {}
        for state in self.states:
            pending_folders = tuple(
                folder for folder in state.folders if folder not in folder_copies
            )
            filtered_df = row_filter(self.read(replace(state, folders=pending_folders)))
            new_folders = self._write(filtered_df, state.partition_by)
            for folder in pending_folders:
                partition = _partition_name(folder) if state.partition_by else ""
                folder_copies[folder] = [
                    copy for copy in new_folders if _partition_name(copy) == partition
                ]
            folders = dict.fromkeys(
                copy for folder in state.folders for copy in folder_copies[folder]
            )
            rewritten_states[state.id] = replace(
                state, folders=tuple(folders), adopted_format=None
            )
        self._switch(
            list(rewritten_states.values()), rewritten_states[self.published().id]
        )

    def abandoned_paths(self) -> list[str]:
        """List orphaned folders that no retained state references.

        An instance only deletes its own writes, so output from failed or superseded earlier runs
        is listed here for manual cleanup. It is safe to delete while no job is running.
        """
        referenced = {folder for state in self.states for folder in state.folders}
        partitioned_writes = {_write_name(folder) for folder in referenced} - referenced
        data_dir = self.root / "data"
        folders = []
        for name in data_dir.names():
            partitions = (data_dir / name).names() if name in partitioned_writes else []
            folders += [f"{name}/{partition}" for partition in partitions] or [name]
        return [
            str(data_dir / folder) for folder in folders if folder not in referenced
        ]

    def _write(
        self,
        df: DataFrame,
        partition_by: str | None,
        files: int | None = None,
        clustered: bool = False,
        shares: Sequence[Column] = (),
    ) -> list[str]:
        name = unique_name(f"write={self._sequence + 1:06d}")
        target = self.root / "data" / name
        if shares and not partition_by:
            write_orc_files([df.filter(predicate) for predicate in shares], target)
        else:
            if files := files or self._files:
                df = _repartition_for_write(df, files, partition_by)
            elif partition_by and not clustered:
                # Unlike repartition, rebalance splits skewed partitions, such as the open versions.
                df = df.hint("rebalance", col(partition_by))
            write_orc(df, target, [partition_by] if partition_by else [])
        self._own_writes.add(name)
        folders = (
            [f"{name}/{partition}" for partition in target.names()]
            if partition_by
            else [name]
        )
        if not folders:
            self._remove_own_writes([name])
        return folders

    def _load_ledger(self) -> None:
        ledger_files = (self.root / "ledger").names()
        if ledger_files:
            ledger = json.loads((self.root / "ledger" / ledger_files[-1]).read_text())
            self._sequence = int(ledger_files[-1].removesuffix(".json"))
            self.states = [State.from_json(entry) for entry in ledger["states"]]
            self.current = self.state(ledger["current"])

    def _switch(self, states: Sequence[State], current: State) -> None:
        ledger = {
            "current": current.id,
            "states": [state.to_json() for state in states],
        }
        (self.root / "ledger" / f"{self._sequence + 1:010d}.json").create(
            json.dumps(ledger)
        )
        previous_folders = [folder for state in self.states for folder in state.folders]
        self._sequence += 1
        self.states, self.current = list(states), current
        self._announce(current)
        log.info(
            "%s shows %s, with run date %s", self.root, current.id, current.run_date
        )
        self._remove_own_writes(previous_folders)

    def _announce(self, state: State) -> None:
        """Post-commit hook to expose the current state to readers that don't use the ledger."""

    def _remove_own_writes(self, folders: Iterable[str]) -> None:
        referenced = {
            _write_name(folder) for state in self.states for folder in state.folders
        }
        for name in (self._own_writes & set(map(_write_name, folders))) - referenced:
            (self.root / "data" / name).remove()
            self._own_writes.remove(name)


def _repartition_for_write(
    df: DataFrame, files: int, partition_by: str | None
) -> DataFrame:
    if partition_by is None:
        return df.repartition(files)
    salt = pmod(xxhash64(as_struct(df.columns), spark_partition_id()), lit(files))
    num_tasks = files * shuffle_partitions(df.sparkSession)
    salted_df = df.withColumn("_file", salt)
    return salted_df.repartition(num_tasks, partition_by, "_file").drop("_file")


def _write_name(folder: str) -> str:
    return folder.partition("/")[0]


def _partition_name(folder: str) -> str:
    return folder.partition("/")[2]
