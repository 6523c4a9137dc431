"""Keep a type-2 history table from full snapshots: run, inspect, correct and export it."""

import argparse
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from annals.dimension import EXTRACT_DATE_COLUMN, VALIDITY_COLUMNS, Dimension
from annals.functions.dates import parse_run_date
from annals.functions.rows import conform_to_schema
from annals.operators import audits, timeline
from annals.operators.legacy import legacy_differences
from annals.operators.preview import outcome_counts
from annals.plans import file_runs, maintenance, runs
from annals.profiles import FOLDER_PROFILES, PROFILES
from annals.queries.index import all_queries
from annals.session import get_session
from annals.sources.catalog import CatalogStore
from annals.sources.deliveries import DEFAULT_FILE_NAME, FAULTS, DeliveryFormat, Landing
from annals.sources.extracts import write_extract
from annals.sources.files import Location
from annals.sources.orc import write_orc
from annals.sources.store import Store
from annals.streaming.deliveries import follow_deliveries

_DIMENSIONS = {"profiles": PROFILES, "folder-profiles": FOLDER_PROFILES}


@dataclass
class Job:
    """One invocation: its arguments, and the things that they name."""

    args: argparse.Namespace

    @cached_property
    def spark(self) -> SparkSession:
        """The session, started only once the arguments have proved valid."""
        return get_session(f"annals {self.args.command}", dict(self.args.conf))

    @cached_property
    def store(self) -> Store:
        """Where the history is published."""
        options = {
            name: getattr(self.args, name)
            for name in ("retain", "files", "partition_by")
        }
        if self.args.table:
            return CatalogStore(self.spark, self.args.table, self.args.store, **options)
        return Store(self.spark, self.args.store, **options)

    @cached_property
    def dimension(self) -> Dimension:
        """A built-in dimension, or the one whose ``Dimension.of`` arguments a JSON file holds.

        Without ``columns`` there, they are those of the history, or else of the first delivery.
        """
        if self.args.dimension in _DIMENSIONS:
            return _DIMENSIONS[self.args.dimension]
        spec = json.loads(Path(self.args.dimension).read_text(encoding="utf-8"))
        stamp = spec.get("stamp")
        if "columns" in spec:
            columns = StructType.fromDDL(spec.pop("columns"))
        elif "store" in self.args and self.store.current:
            columns = self.store.read().drop(*VALIDITY_COLUMNS, stamp or "").schema
        elif getattr(self.args, "by_header", False):
            delivered = self._landing(StructType()).snapshot_by_header(
                self.args.run_date
            )
            columns = delivered.drop(EXTRACT_DATE_COLUMN if stamp else "").schema
        else:
            raise ValueError(
                "name the dimension's columns, or do the first run --by-header"
            )
        return Dimension.of(columns, **spec)

    @cached_property
    def landing(self) -> Landing:
        """Where the deliveries arrive."""
        return self._landing(self.dimension.snapshot_schema)

    @cached_property
    def archive(self) -> Store | None:
        """Where long-closed versions were moved, if that was named."""
        return Store(self.spark, self.args.archive) if self.args.archive else None

    @cached_property
    def snapshot(self) -> DataFrame:
        """The well-formed records of the run date's delivery, unless it is refused."""
        run_date = self.args.run_date
        force = self.args.force
        if not self.args.by_header:
            intake = file_runs.ingest_and_validate(
                self.landing, self.store, run_date, force=force
            )
            return intake.snapshot()
        rows = self.landing.snapshot_by_header(run_date)
        if not force and rows.isEmpty():
            raise ValueError(
                f"the delivery {run_date:%Y%m%d} has no well-formed record"
            )
        return rows

    @property
    def delivered(self) -> DataFrame:
        """Like ``snapshot``, but only read: nothing is written and nothing refused."""
        if self.args.by_header:
            return self.landing.snapshot_by_header(self.args.run_date)
        return self.landing.snapshots([self.args.run_date]).drop("run_date")

    @property
    def snapshots(self) -> DataFrame:
        """The archive of snapshots that the command ``stage`` has loaded."""
        return Store(self.spark, self.args.staging).read()

    def _landing(self, schema: StructType) -> Landing:
        delivery_format = DeliveryFormat(
            schema, self.args.file_name, not self.args.keep_spaces
        )
        return Landing(self.spark, self.args.landing, delivery_format)


def check(job: Job) -> int:
    """Count all lines of a delivery by their status. The exit status is 1 if any is malformed."""
    records = job.landing.records([job.args.run_date])
    counts = records.groupBy("record_status", "bad_column").count().fillna("").collect()
    for status, column, count in sorted(counts):
        print(f"{count} {status} {column}".rstrip())
    return int(any(row.record_status in FAULTS for row in counts))


def first_run(job: Job) -> None:
    """Start the history from one delivery, with every record as an open version."""
    run_date = job.args.run_date
    if job.args.by_header:
        runs.first_run(job.store, job.snapshot, job.dimension, run_date)
    else:
        intake = file_runs.first_run_from_files(
            job.landing,
            job.store,
            job.dimension,
            f"{run_date:%Y%m%d}",
            force=job.args.force,
        )
        print(f"rejected records are in {intake.folder}")
    print(f"published {run_date}")


def monthly_run(job: Job) -> None:
    """Merge one delivery into the history, or redo the latest run."""
    run_date = job.args.run_date
    share = job.args.max_missing_share
    is_full = not job.args.partial
    if not job.args.by_header:
        intake = file_runs.monthly_run_from_files(
            job.landing,
            job.store,
            job.dimension,
            f"{run_date:%Y%m%d}",
            close_missing=is_full,
            max_missing_share=share,
            force=job.args.force,
        )
        print(f"rejected records are in {intake.folder}")
    elif runs.check_snapshot_completeness(
        job.store, job.snapshot, job.dimension, run_date, share
    ):
        runs.monthly_run(
            job.store, job.snapshot, job.dimension, run_date, close_missing=is_full
        )
    else:
        raise ValueError(f"the delivery {run_date:%Y%m%d} lacks too many keys")
    print(f"published {run_date}")


def preview(job: Job) -> None:
    """Count the versions that a monthly run would keep, close and open, without writing."""
    run_date = job.args.run_date
    history = runs.history_before(job.store, run_date)
    counts = outcome_counts(history, job.delivered, job.dimension, run_date).first()
    print(", ".join(f"{count} {outcome}" for outcome, count in counts.asDict().items()))


def compare_legacy(job: Job) -> int:
    """List the rows in which older four-branch jobs differ. The exit status is 1 if any do."""
    run_date = job.args.run_date
    sides = runs.history_before(job.store, run_date), job.delivered
    differences = legacy_differences(
        *sides, job.dimension, run_date, job.args.also_closing
    )
    write_orc(differences, Location(job.spark, job.args.folder))
    counts = (
        job.spark.read.orc(job.args.folder).groupBy("effect").sum("copies").collect()
    )
    print(
        ", ".join(f"{copies} {effect}" for effect, copies in sorted(counts))
        or "no difference"
    )
    return int(bool(counts))


def catch_up(job: Job) -> None:
    """Run every delivery that is newer than the history, in order."""
    _run_deliveries(job, file_runs.run_pending_deliveries)


def follow(job: Job) -> None:
    """Take in newly arrived files, and run the deliveries that are sealed as complete."""
    _run_deliveries(job, follow_deliveries)


def _run_deliveries(job: Job, run: Callable[..., list[date]]) -> None:
    share = job.args.max_missing_share
    force = job.args.force
    for run_date in run(job.landing, job.store, job.dimension, share, force=force):
        print(f"published {run_date}")


def apply_feed(job: Job) -> None:
    """Do a run from a Parquet table of inserts, updates and deletes instead of a snapshot."""
    changes = job.spark.read.parquet(job.args.changes)
    runs.feed_run(job.store, changes, job.dimension, job.args.run_date)
    print(f"published {job.args.run_date}")


def stage(job: Job) -> None:
    """Load all deliveries into a typed archive of snapshots, partitioned by run date."""
    file_runs.stage_snapshots(job.landing, Store(job.spark, job.args.staging))


def rebuild(job: Job) -> None:
    """Replace the history by the one that follows from the archive of snapshots alone."""
    print(
        f"published {maintenance.rebuild(job.store, job.snapshots, job.dimension).run_date}"
    )


def restate(job: Job) -> None:
    """Redo an old run from a corrected delivery, and replay the archive's later snapshots."""
    run_date = job.args.run_date
    changed = maintenance.restate(
        job.store, job.snapshots, job.snapshot, job.dimension, run_date
    )
    print(f"restated {run_date}; {changed.count()} rows were removed or added")


def insert_run(job: Job) -> None:
    """Splice the delivery of a skipped run into the middle of the history."""
    days = job.args.run_date, job.args.next_run
    maintenance.insert_skipped_run(job.store, job.snapshot, job.dimension, *days)


def adopt(job: Job) -> None:
    """Take over an existing ORC history folder or table without copying or changing it."""
    if not job.args.folder and not job.args.table:
        raise ValueError("name the --folder or the --table that holds the history")
    job.store.adopt(job.args.folder or job.store.location(), job.args.run_date)


def copy_table(job: Job) -> None:
    """Start from a copy of a catalog table of any format and layout, which stays as it is."""
    if job.store.current:
        raise ValueError(f"{job.store.root} already holds a published state")
    rows = conform_to_schema(job.spark.table(job.args.source), job.dimension.schema)
    job.store.publish(rows, job.args.run_date)


def migrate(job: Job) -> None:
    """Copy a profile history from the folder layout to the table layout."""
    source = Store(job.spark, job.args.source)
    maintenance.migrate(source, job.store, FOLDER_PROFILES, PROFILES, job.archive)


def states(job: Job) -> None:
    """List the retained states, and the folders that none of them uses."""
    for state in job.store.states:
        role = "current" if state == job.store.current else "retained"
        print(role, state.run_date, *job.store.paths(state))
    for path in job.store.abandoned_paths():
        print("unused", path)


def leftovers(job: Job) -> int:
    """List the store's folders that can be deleted. The exit status is 1 if there are any."""
    paths = maintenance.find_orphaned_folders(
        job.store, job.archive, side_outputs=job.args.side_outputs
    )
    for path in paths:
        print(path)
    return int(bool(paths))


def roll_back(job: Job) -> None:
    """Switch readers back to the state before the current one."""
    print(f"readers get the state of {job.store.roll_back().run_date}")


def rewind(job: Job) -> None:
    """Undo the runs from a run date on."""
    maintenance.undo_runs(job.store, job.args.run_date)


def audit(job: Job) -> int:
    """Count the history's faults. The exit status is 1 if it has any."""
    history = job.store.read()
    keys = audits.find_integrity_violations(history, job.dimension).count()
    versions = audits.find_invalid_intervals(history, job.dimension).count()
    print(f"{keys} keys break the rules; {versions} versions overlap or are inverted")
    return int(keys + versions > 0)


def repair(job: Job) -> None:
    """Leave each key at most one version per day, and quarantine the dropped rows."""
    print(
        f"quarantined {maintenance.repair_history(job.store, job.dimension).count()} rows"
    )


def compact(job: Job) -> None:
    """Rewrite the history into a given number of files."""
    maintenance.compact(job.store, job.args.file_count)


def archive(job: Job) -> None:
    """Move the versions that ended before a day into an archive."""
    maintenance.archive_closed(
        job.store, Store(job.spark, job.args.folder), job.args.before
    )


def erase(job: Job) -> None:
    """Remove the keys in a Parquet table of erasure requests from every state, for good."""
    requests = job.spark.read.parquet(job.args.requests)
    for path in maintenance.erase_keys(
        job.store, requests, job.dimension, job.archive
    ).leftover_paths:
        print("still to be deleted:", path)


def export(job: Job) -> None:
    """Write the history, or the versions that held on one day, as a folder of CSV or ORC files."""
    rows = maintenance.read_full_history(
        job.store, job.archive, job.args.as_of or date.min
    )
    if job.args.as_of:
        rows = timeline.as_of(rows, job.dimension, [job.args.as_of])
    if job.args.orc:
        write_orc(rows.select(*job.args.columns), Location(job.spark, job.args.folder))
    else:
        write_extract(rows.select(*job.args.columns), job.args.folder)


def query(job: Job) -> None:
    """Run a query over a folder of Parquet tables."""
    result = all_queries()[job.args.name](job.spark, job.args.data_dir)
    if job.args.output:
        result.write.parquet(job.args.output)
    else:
        result.show()


def queries(_: Job) -> None:
    """List the queries and what each one is for."""
    for name, function in all_queries().items():
        print(f"{name:32}{function.__doc__.splitlines()[0]}")


def main(argv: Sequence[str] | None = None) -> int:
    """Carry out a command. The exit status is 2 if it was refused."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("annals").setLevel(logging.INFO)
    try:
        return args.action(Job(args)) or 0
    except (ValueError, LookupError, FileNotFoundError, FileExistsError) as refusal:
        print(f"annals {args.command}: {refusal}", file=sys.stderr)
        return 2


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="annals", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_setting,
        help="a Spark setting, as KEY=VALUE",
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def command(action: Callable, *shared: Callable) -> argparse.ArgumentParser:
        name = action.__name__.replace("_", "-")
        text = action.__doc__
        subparser = commands.add_parser(name, help=text, description=text)
        subparser.set_defaults(action=action)
        if shared:
            _add_dimension_arg(subparser)
        for add_arguments in shared:
            add_arguments(subparser)
        return subparser

    command(check, _dated, _landing)
    command(first_run, _dated, _store, _landing, _by_header, _force)
    command(
        monthly_run, _dated, _store, _landing, _by_header, _force, _guard
    ).add_argument(
        "--partial",
        action="store_true",
        help="leave the keys that the delivery lacks open",
    )
    command(preview, _dated, _store, _landing, _by_header)
    command(catch_up, _store, _landing, _force, _guard)
    command(follow, _store, _landing, _force, _guard)
    command(apply_feed, _dated, _store).add_argument("changes", help="the change feed")
    command(stage, _landing, _staging)
    command(rebuild, _store, _staging)
    command(restate, _dated, _store, _landing, _by_header, _force, _staging)
    command(insert_run, _dated, _store, _landing, _by_header, _force).add_argument(
        "next_run", type=_run_date, help="the run that followed, as yyyyMMdd"
    )
    command(adopt, _dated, _store).add_argument(
        "--folder", help="the history after that run"
    )
    command(copy_table, _dated, _store).add_argument(
        "source", help="the history after that run"
    )
    command(migrate, _store, _archive).add_argument(
        "source", help="the store in the folder layout"
    )
    command(states, _store)
    command(leftovers, _store, _archive).add_argument(
        "--side-outputs",
        action="store_true",
        help="also list intakes, quarantines and reports",
    )
    command(roll_back, _store)
    command(rewind, _dated, _store)
    command(audit, _store)
    command(repair, _store)
    command(compact, _store).add_argument("file_count", type=int)
    command(erase, _store, _archive).add_argument(
        "requests", help="has the key, erasure_id and requested_on"
    )

    comparing = command(compare_legacy, _dated, _store, _landing, _by_header)
    comparing.add_argument(
        "folder", help="gets the differing rows as ORC; must not exist yet"
    )
    comparing.add_argument(
        "--also-closing",
        nargs="+",
        default=[],
        metavar="COLUMN",
        help="closes without reopening",
    )

    archiving = command(archive, _store)
    archiving.add_argument("folder", help="the archive's own store")
    archiving.add_argument(
        "--before", type=date.fromisoformat, required=True, metavar="DAY"
    )

    exporting = command(export, _store, _archive)
    exporting.add_argument("folder", help="must not exist yet")
    exporting.add_argument(
        "--orc", action="store_true", help="write plain ORC instead of CSV"
    )
    exporting.add_argument("--as-of", type=date.fromisoformat, metavar="DAY")
    exporting.add_argument("--columns", nargs="+", default=["*"], metavar="COLUMN")

    querying = command(query)
    querying.add_argument("name", choices=all_queries(), metavar="name")
    querying.add_argument("data_dir")
    querying.add_argument(
        "--output", help="a new Parquet folder; by default, show the first rows"
    )
    command(queries)
    return parser


def _add_dimension_arg(parser: argparse.ArgumentParser) -> None:
    choices = f"{', '.join(_DIMENSIONS)} or a JSON file (default: %(default)s)"
    parser.add_argument("--dimension", default="profiles", help=choices)


def _store(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--store", required=True, help="the folder that holds the history"
    )
    parser.add_argument("--table", help="a catalog table that shows the current state")
    parser.add_argument(
        "--retain", type=int, help="how many states stay readable (default: all)"
    )
    parser.add_argument("--files", type=int, help="files per write (default: by size)")
    parser.add_argument(
        "--partitioned",
        action="store_const",
        const="exp_dt",
        dest="partition_by",
        help="split the history by expiry date, so that runs never rewrite closed versions",
    )


def _landing(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--landing", required=True, help="the folder that holds the CSV files"
    )
    parser.add_argument(
        "--file-name", default=DEFAULT_FILE_NAME, help="default: %(default)s"
    )
    parser.add_argument(
        "--keep-spaces", action="store_true", help="before unquoted text"
    )


def _by_header(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--by-header",
        action="store_true",
        help="match clean CSV's fields by name, not by position",
    )


def _force(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--force",
        action="store_true",
        help="run a delivery even if no record is well-formed or its header is in another order",
    )


def _archive(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--archive", help="the store of the history's archive, if it has one"
    )


def _guard(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--max-missing-share",
        type=float,
        help="refuse deliveries that lack more of the open keys",
    )


def _staging(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--staging", required=True, help="the store of the snapshot archive"
    )


def _dated(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("run_date", type=_run_date, help="yyyyMMdd")


def _run_date(text: str) -> date:
    try:
        return parse_run_date(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from None


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form KEY=VALUE")
    return key, value
