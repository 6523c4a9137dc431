"""Retroactive history corrections: roll back, replay or backfill runs, and repair invalid rows."""

from collections.abc import Mapping, Sequence
from datetime import date
from enum import StrEnum, auto
from itertools import groupby, pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    date_sub,
    explode,
    lead,
    least,
    lit,
    struct,
    when,
)

from annals.dimension import VALIDITY_COLUMNS, Dimension
from annals.functions.dates import OPEN_END, covers, day_before, is_inverted
from annals.functions.rows import all_not_null, as_struct
from annals.operators.dedupe import get_discarded_duplicates
from annals.operators.merge import (
    CHANGED,
    MISSING,
    classify,
    initial_history,
    merge_overwriting,
    merge_snapshot,
    merge_versions,
)
from annals.operators.snapshots import backfill, snapshot_at
from annals.operators.timeline import (
    version_window,
    deduplicate_versions,
    filter_valid_versions,
)
from annals.workspace import materialize


class RunKind(StrEnum):
    """How a run changed the history, which determines how it is replayed."""

    FIRST = auto()
    FULL = auto()
    PARTIAL = auto()
    OVERWRITING = auto()
    INSERTED = auto()
    WIDENING = auto()
    FEED = auto()
    UNRECORDED = auto()

    @property
    def rewrites_closed(self) -> bool:
        """Whether the run modifies versions that were already closed."""
        return self in (RunKind.OVERWRITING, RunKind.WIDENING)

    @property
    def is_replayable(self) -> bool:
        """Whether the run can be replayed from its snapshot and the current dimension alone."""
        return self not in (RunKind.WIDENING, RunKind.FEED, RunKind.UNRECORDED)


def roll_back_history(history: DataFrame, run_date: date) -> DataFrame:
    """Undo runs from ``run_date`` on: drop the versions they opened and reopen those they closed."""
    end_date = when(col("exp_dt") >= day_before(run_date), OPEN_END).otherwise(
        col("exp_dt")
    )
    return history.filter(col("eff_dt") < run_date).withColumn("exp_dt", end_date)


def replay(
    history: DataFrame,
    snapshots: DataFrame,
    dimension: Dimension,
    run_dates: Sequence[date],
) -> DataFrame:
    """Apply the archived snapshots for ``run_dates`` to the history in order, using one merge.

    Only the first run is compared with the existing versions. Later runs depend on the snapshots
    alone, so they are backfilled together and the first run's versions are merged with their end
    dates already set.
    """
    if not run_dates:
        return history
    run_snapshots = snapshots.filter(col("run_date").isin(*run_dates))
    versions = materialize(
        backfill(run_snapshots, dimension, run_dates), "replayed_versions"
    )
    is_first_run = col("eff_dt") == run_dates[0]
    incoming = versions.filter(is_first_run)
    merged = merge_versions(
        history, incoming, dimension, run_dates[0], one_per_key=True
    )
    return merged.unionByName(versions.filter(~is_first_run))


def replay_by_run_kind(
    history: DataFrame | None,
    snapshots: DataFrame,
    dimension: Dimension,
    run_kinds: Mapping[date, RunKind],
) -> DataFrame:
    """Replay each archived snapshot according to its run kind, starting empty if ``history`` is None.

    Consecutive full runs share one merge. Skipped runs are backfilled last, as they were originally.
    """
    in_order_dates = sorted(
        day for day in run_kinds if run_kinds[day] != RunKind.INSERTED
    )
    steps = []
    for kind, run_dates in groupby(in_order_dates, run_kinds.get):
        steps += (
            [list(run_dates)] if kind == RunKind.FULL else [[day] for day in run_dates]
        )
    steps += [
        list(pair)
        for pair in pairwise(sorted(run_kinds))
        if run_kinds[pair[0]] == RunKind.INSERTED
    ]

    if history is None:
        initial_dates = (
            steps.pop(0) if steps and run_kinds[steps[0][0]] == RunKind.FULL else []
        )
        history = backfill(
            snapshots.filter(col("run_date").isin(initial_dates)),
            dimension,
            initial_dates,
        )
        history = materialize(history, "replayed_history") if steps else history
    for step_index, run_dates in enumerate(steps):
        # Each merge reads its history twice, so materialize between merges to truncate the plan.
        history = materialize(history, "replayed_history") if step_index else history
        history = _replay_runs(
            history, snapshots, dimension, run_kinds[run_dates[0]], run_dates
        )
    return history


def _replay_runs(
    history: DataFrame,
    snapshots: DataFrame,
    dimension: Dimension,
    kind: RunKind,
    run_dates: list[date],
) -> DataFrame:
    snapshot = snapshot_at(snapshots, run_dates[0])
    match kind:
        case RunKind.FULL:
            return replay(history, snapshots, dimension, run_dates)
        case RunKind.FIRST:
            return initial_history(snapshot, dimension, *run_dates)
        case RunKind.PARTIAL:
            return merge_snapshot(
                history, snapshot, dimension, *run_dates, close_missing=False
            )
        case RunKind.OVERWRITING:
            return merge_overwriting(
                history, snapshot, dimension, *run_dates, dimension.untracked
            )
        case RunKind.INSERTED:
            return backfill_snapshot(history, snapshot, dimension, *run_dates)
    raise ValueError(
        f"the {kind} run of {run_dates[0]} cannot be replayed from snapshots"
    )


def backfill_snapshot(
    history: DataFrame,
    snapshot: DataFrame,
    dimension: Dimension,
    run_date: date,
    next_run: date,
) -> DataFrame:
    """Apply a skipped run's snapshot from ``run_date`` up to, but excluding, ``next_run``.

    A version that conflicts with the snapshot is split, keeping only the parts outside that range.
    """
    if next_run <= run_date:
        raise ValueError(f"the next run, {next_run}, must come after {run_date}")
    incoming = initial_history(snapshot, dimension, run_date, day_before(next_run))
    before = struct("eff_dt", lit(day_before(run_date)).alias("exp_dt"))
    after = struct(lit(next_run).alias("eff_dt"), "exp_dt")
    has_conflict = col("outcome").isin(CHANGED, MISSING)
    intervals = when(has_conflict, array(before, after)).otherwise(
        array(as_struct(VALIDITY_COLUMNS))
    )
    backfilled = (
        classify(history.filter(covers(run_date)), incoming, dimension)
        .withColumn("_piece", explode(intervals))
        .withColumns({c: col("_piece")[c] for c in VALIDITY_COLUMNS})
        .filter(~is_inverted())
        .drop("offer", "outcome", "_piece")
    )
    return history.filter(~covers(run_date)).unionByName(backfilled)


def repair(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Deduplicate versions by key and start date, and truncate any that overlap the next one."""
    day_before_next = date_sub(lead("eff_dt").over(version_window(dimension.keys)), 1)
    return (
        deduplicate_versions(history, dimension, dimension.snapshot_precedence)
        .withColumn("exp_dt", least("exp_dt", day_before_next))
        .select(*history.columns)
    )


def dropped_by_repair(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the rows ``repair`` drops, with ``reason`` 'missing_key', 'inverted' or 'superseded'."""
    reason = when(~all_not_null(dimension.keys), "missing_key").when(
        is_inverted(), "inverted"
    )
    invalid = history.withColumn("reason", reason).filter("reason IS NOT NULL")
    superseded = get_discarded_duplicates(
        filter_valid_versions(history, dimension),
        [*dimension.keys, "eff_dt"],
        dimension.version_precedence,
    )
    return invalid.unionByName(superseded.withColumn("reason", lit("superseded")))
