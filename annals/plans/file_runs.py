"""Jobs that load snapshots from CSV deliveries.

Unless ``force`` is set, a job rejects a delivery that has no well-formed records, which would
close every version, or whose header lists the columns in a different order than the schema.
"""

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial

from annals.dimension import Dimension
from annals.functions.dates import parse_run_date
from annals.plans import runs
from annals.plans.intake import Intake, take_in
from annals.session import run_concurrently
from annals.sources.deliveries import Landing
from annals.sources.store import State, Store

log = logging.getLogger(__name__)


def first_run_from_files(
    landing: Landing,
    store: Store,
    dimension: Dimension,
    run_date_str: str,
    *,
    force: bool = False,
) -> Intake:
    """Open a version for every well-formed record of the delivery ``run_date_str`` (yyyyMMdd)."""
    intake = ingest_and_validate(
        landing, store, parse_run_date(run_date_str), force=force
    )
    runs.first_run(store, intake.snapshot(), dimension, intake.run_date)
    return intake


def monthly_run_from_files(
    landing: Landing,
    store: Store,
    dimension: Dimension,
    run_date_str: str,
    *,
    close_missing: bool = True,
    max_missing_share: float | None = None,
    force: bool = False,
) -> Intake:
    """Merge the delivery ``run_date_str`` (yyyyMMdd) into the published history.

    Rejects the delivery if the share of missing open keys exceeds ``max_missing_share``, when set.
    """
    run_date = parse_run_date(run_date_str)
    runs.validate_run_order(store, run_date)
    intake = ingest_and_validate(landing, store, run_date, force=force)
    snapshot = intake.snapshot()
    if not runs.check_snapshot_completeness(
        store, snapshot, dimension, run_date, max_missing_share
    ):
        raise ValueError(
            f"the delivery {run_date_str} lacks too many keys; see {intake.folder}"
        )
    staged, _ = run_concurrently(
        store.spark,
        lambda: runs.stage_monthly_run(
            store, snapshot, dimension, run_date, close_missing=close_missing
        ),
        lambda: intake.set_aside_ignored(dimension),
    )
    runs.commit_run(store, staged)
    return intake


def ingest_and_validate(
    landing: Landing, store: Store, run_date: date, *, force: bool
) -> Intake:
    """Ingest a delivery and, unless ``force`` is set, raise ``ValueError`` if validation fails."""
    intake = take_in(landing, store, run_date)
    if not force and (rejection_reason := intake.objection()):
        raise ValueError(
            f"the delivery {run_date:%Y%m%d} {rejection_reason}; see {intake.folder}"
        )
    return intake


def run_pending_deliveries(
    landing: Landing,
    store: Store,
    dimension: Dimension,
    max_missing_share: float | None = None,
    *,
    force: bool = False,
) -> list[date]:
    """Ingest the deliveries that are newer than the history and pass them to ``run_intakes``."""
    run_dates = runs.pending_run_dates(store, landing.deliveries())
    ingest_tasks = (
        partial(take_in, landing, store, run_date) for run_date in run_dates
    )
    intakes = run_concurrently(store.spark, *ingest_tasks)
    return run_intakes(intakes, store, dimension, max_missing_share, force=force)


def run_intakes(
    intakes: Sequence[Intake],
    store: Store,
    dimension: Dimension,
    max_missing_share: float | None = None,
    *,
    force: bool = False,
) -> list[date]:
    """Publish one run per intake, starting with an initial load if the store is empty.

    Skips rejected deliveries and those whose share of missing open keys exceeds
    ``max_missing_share``, when set. Returns the run dates that were published.
    """
    run_concurrently(
        store.spark,
        *(partial(intake.set_aside_ignored, dimension) for intake in intakes),
    )
    published_states = []
    for intake in intakes:
        run_date = intake.run_date
        snapshot = intake.snapshot()
        if not force and (rejection_reason := intake.objection()):
            log.warning(
                "refused the delivery of %s, which %s", run_date, rejection_reason
            )
            runs.record_decision(store, run_date, accepted=False)
        elif store.current is None:
            published_states.append(
                runs.first_run(store, snapshot, dimension, run_date, deduplicate=True)
            )
        elif runs.check_snapshot_completeness(
            store, snapshot, dimension, run_date, max_missing_share
        ):
            published_states.append(
                runs.monthly_run(store, snapshot, dimension, run_date)
            )
    return [state.run_date for state in published_states]


def stage_snapshots(
    landing: Landing, staging: Store, run_dates: Sequence[date] | None = None
) -> State:
    """Load deliveries (all by default) into an archive partitioned by ``run_date``.

    Reloading a run date overwrites its partition without rewriting the other partitions.
    """
    run_dates = list(landing.deliveries()) if run_dates is None else run_dates
    return staging.publish(
        landing.snapshots(run_dates),
        partition_by="run_date",
        beside=staging.current and staging.current.without(run_dates),
        clustered=True,
    )
