"""Incremental runs that merge successive snapshots into a published history.

The store's ledger tracks completed runs, so every job here can be interrupted at any point and
safely retried.
"""

import json
import logging
from collections.abc import Callable, Iterable, Mapping
from datetime import date, timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from annals.dimension import Dimension
from annals.functions.dates import OPEN_END, day_before, start_of_day
from annals.functions.rows import all_not_null
from annals.operators.corrections import RunKind, roll_back_history
from annals.operators.dedupe import top_row_per_key, row_count_deltas
from annals.operators.feed import merge_changes
from annals.operators.merge import (
    initial_history,
    merge_overwriting,
    merge_snapshot,
    merge_widening,
)
from annals.operators.preview import key_coverage
from annals.operators.snapshots import run_dates, snapshot_at
from annals.plans.suppression import exclude_suppressed_keys
from annals.sources.files import deterministic_name
from annals.sources.store import State, Store

log = logging.getLogger(__name__)

Merge = Callable[[DataFrame], DataFrame]

# Key in a state's marks that holds the archive cut-off: versions that expired earlier are archived.
ARCHIVED_BEFORE = "archived_before"

_DECISION_SCHEMA = (
    "run_date DATE, open_users BIGINT, snapshot_users BIGINT, missing_users BIGINT,"
    " accepted BOOLEAN"
)


def first_run(
    store: Store,
    snapshot: DataFrame,
    dimension: Dimension,
    run_date: date,
    *,
    deduplicate: bool = False,
) -> State:
    """Run the initial load, replacing the store's history with the snapshot rows as open versions.

    ``deduplicate`` drops null keys and keeps one row per key, as a merge would.
    """
    history = initial_history(
        exclude_suppressed_keys(store, snapshot, dimension), dimension, run_date
    )
    if deduplicate:
        valid_rows = history.filter(all_not_null(dimension.keys))
        history = top_row_per_key(
            valid_rows, dimension.keys, dimension.snapshot_precedence
        )
    run_kind = RunKind.FULL if deduplicate else RunKind.FIRST
    return store.publish(
        history, run_date, marks={}, runs={run_date: run_kind}, clustered=True
    )


def monthly_run(
    store: Store,
    snapshot: DataFrame,
    dimension: Dimension,
    run_date: date,
    *,
    close_missing: bool = True,
) -> State:
    """Merge a snapshot into the store's history and publish the result; see ``publish_run``.

    Dimension attributes missing from the stored schema are added by ``merge_widening``.
    """
    staged_state = stage_monthly_run(
        store, snapshot, dimension, run_date, close_missing=close_missing
    )
    return commit_run(store, staged_state)


def stage_monthly_run(
    store: Store,
    snapshot: DataFrame,
    dimension: Dimension,
    run_date: date,
    *,
    close_missing: bool = True,
) -> State:
    """Stage a ``monthly_run`` without publishing it. Call ``commit_run`` to publish."""
    stored_columns = (state_before(store, run_date) or store.published()).schema.names
    adds_columns = any(column not in stored_columns for column in dimension.attributes)
    merge_operator = merge_widening if adds_columns else merge_snapshot
    run_kind = (
        RunKind.WIDENING
        if adds_columns
        else RunKind.FULL if close_missing else RunKind.PARTIAL
    )
    snapshot = exclude_suppressed_keys(store, snapshot, dimension)

    def merge(history: DataFrame) -> DataFrame:
        return merge_operator(
            history, snapshot, dimension, run_date, close_missing=close_missing
        )

    return stage_run(store, run_date, run_kind, merge)


def overwriting_run(
    store: Store, snapshot: DataFrame, dimension: Dimension, run_date: date
) -> State:
    """Merge a snapshot and overwrite untracked columns in all versions of its keys (SCD Type 1).

    Raises ``ValueError`` if the history has an archive, whose versions would keep stale values.
    """
    if archived_before(store):
        raise ValueError(
            f"{store.root} has an archive, whose versions a run cannot overwrite"
        )
    snapshot = exclude_suppressed_keys(store, snapshot, dimension)

    def merge(history: DataFrame) -> DataFrame:
        return merge_overwriting(
            history, snapshot, dimension, run_date, dimension.untracked
        )

    return publish_run(store, run_date, RunKind.OVERWRITING, merge)


def feed_run(
    store: Store, changes: DataFrame, dimension: Dimension, run_date: date
) -> State:
    """Merge and publish the feed changes that were made and received by the end of ``run_date``."""
    cut_off = start_of_day(run_date + timedelta(days=1))
    eligible_changes = changes.filter(
        (col("changed_at") < cut_off) & (col("received_at") < cut_off)
    )

    def merge(history: DataFrame) -> DataFrame:
        return merge_changes(
            history,
            exclude_suppressed_keys(store, eligible_changes, dimension),
            dimension,
            run_date,
        )

    return publish_run(store, run_date, RunKind.FEED, merge)


def publish_run(store: Store, run_date: date, run_kind: RunKind, merge: Merge) -> State:
    """Apply ``merge`` to the history and publish the result as the run for ``run_date``.

    Rerunning the latest run recomputes it from the preceding state, and keeps the published state
    if the result is unchanged. An earlier run date raises ``ValueError``.
    """
    return commit_run(store, stage_run(store, run_date, run_kind, merge))


def stage_run(store: Store, run_date: date, run_kind: RunKind, merge: Merge) -> State:
    """Write the result of a run without publishing it.

    If the history is partitioned by ``exp_dt``, ``merge`` receives only the open versions and the
    other partitions' files are reused, unless ``run_kind`` also rewrites closed versions.
    """
    validate_run_order(store, run_date)
    base_state = state_before(store, run_date)
    if (
        base_state
        and base_state.partition_by == "exp_dt"
        and not run_kind.rewrites_closed
    ):
        history = store.read(base_state.only([OPEN_END]))
        closed_partitions = base_state.without([OPEN_END])
    else:
        history = history_before(store, run_date)
        closed_partitions = None
    return store.stage(
        merge(history),
        run_date,
        parent=base_state,
        beside=closed_partitions,
        runs_from=base_state and run_date,
        runs=runs_before(store.published(), run_date) | {run_date: run_kind},
        clustered=closed_partitions is not None,
    )


def commit_run(store: Store, staged_state: State) -> State:
    """Publish a staged run, or discard it if that run is already published with identical rows."""
    published_state = store.published()
    run_date = staged_state.run_date
    if (
        staged_state.runs == published_state.runs
        and staged_state.schema.names == published_state.schema.names
    ):
        is_affected = affected_by_runs({run_date: RunKind(staged_state.runs[run_date])})
        if row_count_deltas(
            store.read().filter(is_affected),
            store.read(staged_state).filter(is_affected),
        ).isEmpty():
            log.info("run %s was already published with the same result", run_date)
            store.discard(staged_state)
            return published_state
    return store.commit(staged_state)


def affected_by_runs(run_kinds: Mapping[date, RunKind]) -> Column:
    """Return a predicate matching the versions that the given runs may have written."""
    if any(kind.rewrites_closed for kind in run_kinds.values()):
        return lit(True)
    return col("exp_dt") >= day_before(min(run_kinds))


def recorded_runs(state: State) -> dict[date, RunKind]:
    """Return the runs included in a state, ordered by date.

    If external jobs maintained the history, one ``UNRECORDED`` entry covers runs up to its date.
    """
    run_kinds = ({state.run_date: RunKind.UNRECORDED} if state.run_date else {}) | dict(
        state.runs
    )
    return {day: RunKind(run_kinds[day]) for day in sorted(run_kinds)}


def runs_before(state: State, run_date: date) -> dict[date, RunKind]:
    """Return the ``recorded_runs`` that remain after rolling back those on or after ``run_date``."""
    return {
        min(day, day_before(run_date)): kind
        for day, kind in recorded_runs(state).items()
        if day < run_date or kind == RunKind.UNRECORDED
    }


def validate_run_order(store: Store, run_date: date) -> None:
    """Raise if no history is published or ``run_date`` precedes the latest published run."""
    published_state = store.published()
    if published_state.run_date and run_date < published_state.run_date:
        raise ValueError(
            f"run {run_date} is out of order: {published_state.run_date} is published"
        )


def state_before(store: Store, run_date: date) -> State | None:
    """Find the retained state equal to the current one minus the runs on or after ``run_date``.

    Returns None if reverting would also lose an earlier run, a repair or another correction.
    """
    for state in store.ancestry(store.published()):
        if state.run_date is None or state.run_date < run_date:
            return state
        if state.runs_from is None or state.runs_from < run_date:
            break
    return None


def history_before(store: Store, run_date: date) -> DataFrame:
    """Return the history before a run, from a retained state or by rolling back the current one."""
    base_state = state_before(store, run_date)
    return (
        store.read(base_state) if base_state else rewind_current_state(store, run_date)
    )


def rewind_current_state(store: Store, run_date: date) -> DataFrame:
    """Return the current history with the runs on or after ``run_date`` rolled back.

    Raises ``ValueError`` if versions closed by those runs may have been archived.
    """
    if requires_archive(store, day_before(run_date)):
        raise ValueError(
            f"run {run_date} cannot be undone: what it closed is in the archive"
        )
    return roll_back_history(store.read(), run_date)


def archived_before(store: Store) -> date | None:
    """Return the date before which expired versions were archived, or None without an archive."""
    cut_off = store.published().marks.get(ARCHIVED_BEFORE)
    return cut_off and date.fromisoformat(cut_off)


def requires_archive(store: Store, as_of_date: date) -> bool:
    """Return whether versions valid on ``as_of_date`` may have been moved to the archive."""
    return as_of_date < (archived_before(store) or date.min)


def pending_run_dates(store: Store, available_dates: Iterable[date]) -> list[date]:
    """Return the available run dates after the latest published run, in ascending order."""
    last_run_date = store.current and store.current.run_date
    return sorted(
        run_date
        for run_date in available_dates
        if not last_run_date or run_date > last_run_date
    )


def catch_up(
    store: Store,
    snapshots: DataFrame,
    dimension: Dimension,
    max_missing_share: float | None = None,
) -> list[date]:
    """Publish a run for each pending snapshot in an archive, and return the published run dates.

    With ``max_missing_share``, snapshots that fail ``check_snapshot_completeness`` are skipped.
    """
    published_dates = []
    for run_date in pending_run_dates(store, run_dates(snapshots)):
        snapshot = snapshot_at(snapshots, run_date)
        if check_snapshot_completeness(
            store, snapshot, dimension, run_date, max_missing_share
        ):
            published_dates.append(
                monthly_run(store, snapshot, dimension, run_date).run_date
            )
    return published_dates


def check_snapshot_completeness(
    store: Store,
    snapshot: DataFrame,
    dimension: Dimension,
    run_date: date,
    max_missing_share: float | None,
) -> bool:
    """Check whether a snapshot is complete enough to close missing keys, and record the decision.

    It passes if at most ``max_missing_share`` of the open keys are missing. If the threshold is
    None, it always passes and no decision is recorded.
    """
    if max_missing_share is None:
        return True
    coverage = key_coverage(
        history_before(store, run_date), snapshot, dimension
    ).first()
    accepted = (
        coverage.missing_keys <= Fraction(str(max_missing_share)) * coverage.open_keys
    )
    counts = {
        "open_users": coverage.open_keys,
        "snapshot_users": coverage.snapshot_keys,
        "missing_users": coverage.missing_keys,
    }
    record_decision(store, run_date, accepted, **counts)
    if not accepted:
        log.warning(
            "refused the snapshot of %s, which lacks too many users: %s",
            run_date,
            counts,
        )
    return accepted


def record_decision(
    store: Store, run_date: date, accepted: bool, **counts: int
) -> None:
    """Record whether a snapshot was accepted. A retry with the same result is a no-op."""
    decision = {"run_date": run_date.isoformat(), **counts, "accepted": accepted}
    decision_path = (
        store.root
        / "decisions"
        / f"{deterministic_name(f'{run_date:%Y%m%d}', decision)}.json"
    )
    if not decision_path.exists():
        decision_path.create(json.dumps(decision))


def read_decisions(store: Store) -> DataFrame:
    """Read all snapshot acceptance decisions recorded for the store."""
    folder = store.root / "decisions"
    folder.make_folder()
    return store.spark.read.json(str(folder), _DECISION_SCHEMA)


def rejected_run_dates(store: Store) -> set[date]:
    """Return the run dates that have a rejected snapshot and no accepted or published one."""
    folder = store.root / "decisions"
    dates_by_acceptance = {
        True: set(store.current.runs if store.current else ()),
        False: set(),
    }
    for file_name in folder.names():
        decision = json.loads((folder / file_name).read_text())
        dates_by_acceptance[decision["accepted"]].add(
            date.fromisoformat(decision["run_date"])
        )
    return dates_by_acceptance[False] - dates_by_acceptance[True]
