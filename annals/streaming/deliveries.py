"""Streaming ingestion from a landing folder, with one run per delivery."""

from datetime import date
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from annals.dimension import Dimension
from annals.plans.file_runs import run_intakes
from annals.plans.intake import Intake, intake_folder, read_lines, take_in, write_lines
from annals.plans.runs import pending_run_dates
from annals.sources.deliveries import Landing
from annals.sources.files import FileEntry, Location
from annals.sources.store import Store
from annals.streaming.batches import FILE_SOURCE_OPTIONS, run_available_now


def follow_deliveries(
    landing: Landing,
    store: Store,
    dimension: Dimension,
    max_missing_share: float | None = None,
    *,
    force: bool = False,
) -> list[date]:
    """Ingest files that arrived since the last call and process the complete deliveries.

    Files are parsed once on arrival, regardless of batch boundaries. Deliveries are processed in
    order and only once sealed, so a partial delivery is never treated as complete. A rejected
    delivery can be resent, with the same or different file names, until a later one is published.
    Returns the published run dates; see ``run_intakes`` for the options.
    """
    # Check seals before starting the stream so it ingests every file in the sealed deliveries.
    sealed_dates = list(
        takewhile(landing.is_sealed, pending_run_dates(store, landing.deliveries()))
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_lines(
            landing.parse(batch_df), _stream_intake_folder(store) / f"_batch={batch_id}"
        )

    _stream_intake_folder(store).make_folder()
    run_available_now(
        landing.stream(**FILE_SOURCE_OPTIONS).writeStream.foreachBatch(write_batch),
        store,
    )
    intakes = [sealed_intake(landing, store, run_date) for run_date in sealed_dates]
    return run_intakes(intakes, store, dimension, max_missing_share, force=force)


def sealed_intake(landing: Landing, store: Store, run_date: date) -> Intake:
    """Return an intake with the parsed lines of a delivery's current files.

    The file source reads each file name only once. If sizes and modification times show that files
    have since been replaced or removed, the delivery is re-ingested.
    """
    lines_df = read_lines(_stream_intake_folder(store), landing.format).filter(
        col("run_date") == run_date
    )
    ingested_files = sorted(
        FileEntry(*row) for row in lines_df.select("_entry.*").distinct().collect()
    )
    if ingested_files != [
        entry for entry in landing.deliveries()[run_date] if entry.size
    ]:
        return take_in(landing, store, run_date)
    return Intake(
        run_date, landing.format, intake_folder(landing, store, run_date), lines_df
    )


def _stream_intake_folder(store: Store) -> Location:
    return store.root / "intake" / "stream"
