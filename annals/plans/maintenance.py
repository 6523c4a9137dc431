"""Maintenance jobs that correct, archive, compact or migrate a published history."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, expr, lit, year

from annals.dimension import Dimension
from annals.functions.dates import day_before
from annals.functions.rows import conform_to_schema, as_struct, text_literal
from annals.operators.audits import find_invalid_intervals
from annals.operators.corrections import (
    RunKind,
    dropped_by_repair,
    repair,
    replay,
    replay_by_run_kind,
    backfill_snapshot,
)
from annals.operators.dedupe import multiset_diff
from annals.operators.skew import lookup_join
from annals.operators.snapshots import run_dates
from annals.plans import runs
from annals.plans.suppression import suppress_keys, exclude_suppressed_keys
from annals.session import MAX_CONCURRENT_STEPS
from annals.sources.files import unique_name
from annals.sources.orc import write_orc
from annals.sources.store import State, Store

# Key in a live state's marks that holds the ID of the matching archive state.
_ARCHIVE_STATE = "archive_state"
# Store subfolders where jobs write side outputs.
_SIDE_OUTPUTS = ("intake", "quarantine", "restatement")


def rebuild(store: Store, snapshots: DataFrame, dimension: Dimension) -> State:
    """Rebuild the history from a snapshot archive and publish it.

    Previously rejected snapshots are skipped. Runs recorded as partial or overwriting are replayed
    with the same run kind, and all others are replayed as full runs.
    """
    recorded_kinds = runs.recorded_runs(store.current) if store.current else {}
    preserved_kinds = (RunKind.PARTIAL, RunKind.OVERWRITING)
    run_kinds = {
        day: (
            recorded_kinds[day]
            if recorded_kinds.get(day) in preserved_kinds
            else RunKind.FULL
        )
        for day in set(run_dates(snapshots)) - runs.rejected_run_dates(store)
    }
    history = replay_by_run_kind(
        None, exclude_suppressed_keys(store, snapshots, dimension), dimension, run_kinds
    )
    return store.publish(
        history, max(run_kinds, default=None), marks={}, runs=run_kinds
    )


def apply_pending_snapshots(
    store: Store, snapshots: DataFrame, dimension: Dimension
) -> State:
    """Apply all pending snapshots in one batch, skipping rejected ones, and publish the result."""
    pending_dates = runs.pending_run_dates(
        store, set(run_dates(snapshots)) - runs.rejected_run_dates(store)
    )
    if not pending_dates:
        return store.published()
    history = replay(
        store.read(),
        exclude_suppressed_keys(store, snapshots, dimension),
        dimension,
        pending_dates,
    )
    run_kinds = runs.recorded_runs(store.published()) | dict.fromkeys(
        pending_dates, RunKind.FULL
    )
    return store.publish(
        history, pending_dates[-1], runs_from=pending_dates[0], runs=run_kinds
    )


def restate(
    store: Store,
    snapshots: DataFrame,
    corrected_snapshot: DataFrame,
    dimension: Dimension,
    run_date: date,
) -> DataFrame:
    """Reprocess a past run with ``corrected_snapshot`` and replay the runs published after it.

    Each run keeps its original run kind, and later runs use their archived snapshots. Other
    snapshots in the archive, such as rejected ones, are ignored. Raises ``ValueError`` if any of
    the runs came from a change feed or added columns.

    Returns the rows removed from or added to the history, with their ``effect``.
    """
    current_state = _require_state_with_run(store, run_date)
    run_kinds = {run_date: RunKind.FULL} | _runs_from(store, run_date)
    if non_replayable := [
        f"{day} ({kind})" for day, kind in run_kinds.items() if not kind.is_replayable
    ]:
        raise ValueError(
            f"these runs cannot be replayed from snapshots: {', '.join(non_replayable)}"
        )
    if RunKind.OVERWRITING in run_kinds.values() and runs.archived_before(store):
        raise ValueError(
            f"{store.root} has an archive, whose versions a run cannot overwrite"
        )
    later_snapshots = snapshots.filter(
        col("run_date").isin(run_kinds.keys() - {run_date})
    )
    if missing_dates := sorted(
        map(str, run_kinds.keys() - {run_date, *run_dates(later_snapshots)})
    ):
        raise ValueError(
            f"the archive lacks the snapshots of the published runs {missing_dates}"
        )

    replay_snapshots = later_snapshots.unionByName(
        corrected_snapshot.withColumn("run_date", lit(run_date))
    )
    replay_snapshots = exclude_suppressed_keys(store, replay_snapshots, dimension)
    base_state = runs.state_before(store, run_date)
    staged_state = store.stage(
        replay_by_run_kind(
            runs.history_before(store, run_date), replay_snapshots, dimension, run_kinds
        ),
        current_state.run_date,
        parent=base_state,
        runs_from=base_state and run_date,
        runs=runs.runs_before(current_state, run_date) | run_kinds,
    )
    is_affected = runs.affected_by_runs(run_kinds)
    diff = multiset_diff(
        store.read(current_state).filter(is_affected),
        store.read(staged_state).filter(is_affected),
    )
    report = _write_side_output(store, "restatement", diff)
    store.commit(staged_state)
    return report


def undo_runs(store: Store, run_date: date) -> State:
    """Roll back the runs on or after ``run_date`` and publish. Those runs become pending again."""
    remaining_runs = runs.runs_before(
        _require_state_with_run(store, run_date), run_date
    )
    return store.publish(
        runs.rewind_current_state(store, run_date),
        day_before(run_date),
        runs=remaining_runs,
    )


def insert_skipped_run(
    store: Store,
    snapshot: DataFrame,
    dimension: Dimension,
    run_date: date,
    next_run: date,
) -> State:
    """Backfill a late-arriving snapshot between two runs and publish the result."""
    run_kinds = {run_date: RunKind.INSERTED} | runs.recorded_runs(
        _require_state_with_run(store, next_run)
    )
    if runs.requires_archive(store, run_date):
        raise ValueError(
            f"run {run_date} cannot be inserted: its versions are in the archive"
        )
    snapshot = exclude_suppressed_keys(store, snapshot, dimension)
    return store.publish(
        backfill_snapshot(store.read(), snapshot, dimension, run_date, next_run),
        runs=run_kinds,
    )


def repair_history(store: Store, dimension: Dimension) -> DataFrame:
    """Repair, validate and publish the history, and return the quarantined rows."""
    history = store.read()
    quarantined_rows = _write_side_output(
        store, "quarantine", dropped_by_repair(history, dimension)
    )
    staged_state = store.stage(repair(history, dimension))
    if not find_invalid_intervals(store.read(staged_state), dimension).isEmpty():
        store.discard(staged_state)
        raise RuntimeError(
            "the repaired history still has overlapping or inverted versions"
        )
    store.commit(staged_state)
    return quarantined_rows


@dataclass(frozen=True)
class ErasureResult:
    """The result of ``erase_keys``.

    Attributes:
        receipt: The ``rows_removed`` from the current state per ``erasure_id``. Contains no keys.
        leftover_paths: Files from earlier runs that are no longer part of the history but may
            still contain the erased keys. The operator is responsible for deleting them.
    """

    receipt: DataFrame
    leftover_paths: list[str]


def erase_keys(
    store: Store,
    requests: DataFrame,
    dimension: Dimension,
    archive: Store | None = None,
) -> ErasureResult:
    """Delete the requested keys from every retained state and suppress them permanently.

    A rollback cannot restore them, and later runs, restatements and rebuilds ignore their rows.
    ``requests`` has the key columns, ``erasure_id`` and ``requested_on``. If a key has several
    requests, its rows count toward the earliest. ``archive`` is required if the history has one.
    """
    history = read_full_history(store, archive)
    key_columns = list(dimension.keys)
    earliest_requests = requests.groupBy(*key_columns).agg(
        F.min(as_struct(["requested_on", "erasure_id"]))["erasure_id"].alias(
            "erasure_id"
        )
    )
    removed_counts = (
        history.groupBy(*key_columns).count().join(earliest_requests, key_columns)
    )
    receipt = (
        requests.select("erasure_id")
        .join(removed_counts, "erasure_id", "left")
        .selectExpr("erasure_id", "coalesce(count, 0) AS rows_removed")
    )
    receipt = _write_side_output(store, "erasure_receipt", receipt)

    suppress_keys(store, earliest_requests, dimension)
    adopted_paths = [
        path for state in store.states if state.adopted_format for path in state.folders
    ]
    for target_store in filter(None, (store, archive)):
        target_store.rewrite(
            lambda df: lookup_join(df, earliest_requests, key_columns, "left_anti")
        )
    return ErasureResult(
        receipt,
        adopted_paths + find_orphaned_folders(store, archive, side_outputs=True),
    )


def find_orphaned_folders(
    store: Store, archive: Store | None = None, *, side_outputs: bool = False
) -> list[str]:
    """List store-managed folders that no retained state references, and optionally side outputs.

    They are safe to delete while no job is running. Adopted folders are never included.
    """
    orphaned_paths = store.abandoned_paths() + (
        archive.abandoned_paths() if archive else []
    )
    side_output_folders = [store.root / name for name in _SIDE_OUTPUTS if side_outputs]
    return orphaned_paths + [
        str(folder) for folder in side_output_folders if folder.exists()
    ]


def archive_closed(live_store: Store, archive: Store, cut_off: date) -> None:
    """Move versions that expired before ``cut_off`` to an archive partitioned by year.

    The move takes effect when the remaining live history is published, because the live state
    references its matching archive state. Archive data from an interrupted job is never reused.
    """
    should_archive = col("exp_dt") < cut_off
    history = live_store.read()
    previous_archive_state = _archive_state(live_store, archive)
    if previous_archive_state and history.filter(should_archive).isEmpty():
        return
    rows_to_archive = history.filter(should_archive).withColumn(
        "archive_year", year("exp_dt")
    )
    archive_state = archive.publish(
        rows_to_archive, partition_by="archive_year", beside=previous_archive_state
    )
    latest_cut_off = max(cut_off, runs.archived_before(live_store) or cut_off)
    marks = {
        _ARCHIVE_STATE: archive_state.id,
        runs.ARCHIVED_BEFORE: latest_cut_off.isoformat(),
    }
    live_store.publish(history.filter(~should_archive), marks=marks)


def with_archive(live_store: Store, archive: Store) -> DataFrame:
    """Union live and archived rows, with their ``store`` and ``archive_year`` (null if live)."""
    live_rows = live_store.read().selectExpr(
        "*", "'live' AS store", "int(NULL) AS archive_year"
    )
    archive_state = _archive_state(live_store, archive)
    if archive_state is None:
        return live_rows
    archived_rows = archive.read(archive_state).withColumn("store", lit("archive"))
    return live_rows.unionByName(archived_rows, allowMissingColumns=True)


def read_full_history(
    live_store: Store, archive: Store | None = None, since: date = date.min
) -> DataFrame:
    """Read all versions valid on or after ``since``. Older versions may also be returned.

    ``archive`` is required if any of the requested versions may have been archived.
    """
    if not runs.requires_archive(live_store, since):
        return live_store.read()
    if archive is None:
        cut_off = runs.archived_before(live_store)
        raise ValueError(
            f"name the archive, which has the versions that ended before {cut_off}"
        )
    archived_rows = archive.read(_archive_state(live_store, archive)).drop(
        "archive_year"
    )
    return live_store.read().unionByName(archived_rows, allowMissingColumns=True)


def compact(store: Store, files: int) -> State:
    """Compact the history into ``files`` similarly sized files, or at most that many per partition.

    Shuffling into a few files would send the whole table, in its larger row format, through a few
    tasks. To avoid that, each output is copied directly from its input files if they split evenly.
    """
    history, state = store.read(), store.current
    can_skip_shuffle = (
        state and not state.partition_by and 0 < files <= MAX_CONCURRENT_STEPS
    )
    return store.publish(
        history,
        files=files,
        shares=_balanced_file_filters(history, files) if can_skip_shuffle else (),
    )


def _balanced_file_filters(
    df: DataFrame, num_groups: int, tolerance: float = 0.1
) -> list[Column]:
    """Return filters that split files into groups with similar row counts, or [] if unbalanced."""
    file_name_column = "_metadata.file_name"
    file_row_counts = df.groupBy(col(file_name_column)).count().collect()
    file_groups = [[] for _ in range(num_groups)]
    group_sizes = [0] * num_groups
    for file_name, row_count in sorted(
        file_row_counts, key=lambda row: (-row[1], row[0])
    ):
        smallest_index = group_sizes.index(min(group_sizes))
        file_groups[smallest_index].append(text_literal(file_name))
        group_sizes[smallest_index] += row_count
    mean_size = sum(group_sizes) / num_groups
    if not all(file_groups) or any(
        abs(size - mean_size) > tolerance * mean_size for size in group_sizes
    ):
        return []
    return [
        expr(f"{file_name_column} IN ({', '.join(names)})") for names in file_groups
    ]


def with_file_numbers(df: DataFrame) -> DataFrame:
    """Add ``file_no``, the source file's 1-based position by name, to rows read from one folder."""
    file_names = sorted(path.rpartition("/")[2] for path in df.inputFiles())
    file_number = array_position(lit(file_names), col("_metadata.file_name"))
    return df.withColumn("file_no", file_number.cast("int"))


def migrate(
    source: Store,
    target: Store,
    old: Dimension,
    new: Dimension,
    archive: Store | None = None,
) -> State:
    """Migrate a history to a new schema. Columns are matched by name, and all must be present.

    ``archive`` is required if the history has one, and also gets a state with the new schema.
    """

    def convert_schema(df: DataFrame) -> DataFrame:
        return conform_to_schema(
            df.withColumnsRenamed(dict(zip(old.stamps, new.stamps))), new.schema
        )

    state = source.published()
    marks = dict(state.marks)
    if _ARCHIVE_STATE in marks:
        if archive is None:
            raise ValueError(
                f"{source.root} has an archive, which must be migrated with it"
            )
        archived_rows = convert_schema(archive.read(_archive_state(source, archive)))
        rows_with_year = archived_rows.withColumn("archive_year", year("exp_dt"))
        marks[_ARCHIVE_STATE] = archive.publish(
            rows_with_year, partition_by="archive_year"
        ).id
    return target.publish(
        convert_schema(source.read()), state.run_date, marks=marks, runs=state.runs
    )


def _runs_from(store: Store, run_date: date) -> dict[date, RunKind]:
    """Return the published runs on or after ``run_date``.

    Runs by external jobs are inferred from the versions' validity dates and treated as full runs.
    """
    recorded_kinds = runs.recorded_runs(store.published())
    run_kinds = {day: kind for day, kind in recorded_kinds.items() if day >= run_date}
    for end_date in [
        day for day, kind in run_kinds.items() if kind == RunKind.UNRECORDED
    ]:
        del run_kinds[end_date]
        boundary_dates = store.read().selectExpr(
            "explode(array(eff_dt, date_add(exp_dt, 1))) AS run_date"
        )
        inferred_dates = run_dates(
            boundary_dates.filter(col("run_date").between(run_date, end_date))
        )
        run_kinds = dict.fromkeys(inferred_dates, RunKind.FULL) | run_kinds
    return run_kinds


def _require_state_with_run(store: Store, run_date: date) -> State:
    """Return the current state, or raise ``ValueError`` if it has not reached ``run_date``."""
    state = store.published()
    if state.run_date is None or run_date > state.run_date:
        raise ValueError(f"run {run_date} has not been published in {store.root}")
    return state


def _archive_state(live_store: Store, archive: Store) -> State | None:
    state_id = live_store.published().marks.get(_ARCHIVE_STATE)
    state = archive.state(state_id)
    if state_id and state is None:
        raise LookupError(
            f"{archive.root} doesn't hold the archive of {live_store.root}"
        )
    return state


def _write_side_output(store: Store, output_name: str, df: DataFrame) -> DataFrame:
    """Write a job's side output alongside the history and read it back."""
    folder = store.root / output_name / unique_name(output_name)
    write_orc(df, folder)
    return store.spark.read.schema(df.schema).orc(str(folder))
