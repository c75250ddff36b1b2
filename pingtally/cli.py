"""The command line: ``python -m pingtally COMMAND --input FOLDER --output FOLDER ...``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from functools import partial
from itertools import product

from pingtally.concurrency import run_concurrently
from pingtally.dates import DAY, HISTORY_START, DateRange, current_date
from pingtally.ingest.ping_table import PingTable
from pingtally.ingest.uploads import UploadTables
from pingtally.models.queries import CUTOFF
from pingtally.plans.catalog import REPORTS, UnknownSelection, select_reports
from pingtally.plans.client_status import ClientStatusTable
from pingtally.plans.closing import run_nightly_close
from pingtally.plans.deployment import (
    Selection,
    deploy_selection,
    summarize_deployment,
    build_component_selection,
)
from pingtally.plans.materialize import ReportTables
from pingtally.plans.metastore import register, register_unified_pings_view
from pingtally.plans.restatement import restate
from pingtally.queries import QUERIES
from pingtally.reports.grain import Grain
from pingtally.session import build_session
from pingtally.sources.pings import LegacyApp, PingSource
from pingtally.streaming.jobs import PRODUCTION_TRIGGER_INTERVAL, StreamJob
from pingtally.streaming.live_reports import LiveReports
from pingtally.streaming.queries import STREAMS


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        _build_selection(args)
    except UnknownSelection as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("pingtally").setLevel(
        logging.DEBUG if args.verbose else logging.INFO
    )
    args.command(Commands(args))


class Commands:
    """One public method per command. Its docstring is the command's help text."""

    def __init__(self, args: argparse.Namespace):
        self.args = args
        self.spark = build_session().newSession()
        if args.legacy_app:
            for key, value in LegacyApp(*args.legacy_app).settings().items():
                self.spark.conf.set(key, value)
        self.source = PingSource(
            self.spark, args.input, files_per_batch=args.files_per_batch
        )
        self.output = args.output
        self.start = args.start
        self.today = args.today or current_date()
        self.grain = Grain(args.grain)

    def deploy(self) -> None:
        """Build the stable table, live table and view of the reports, and list what they hold."""
        period = (self.start, self.today)
        selection = _build_selection(self.args)
        deployed = deploy_selection(
            self.source, self.output, *period, selection, self.grain
        )
        if self.args.database:
            register_unified_pings_view(
                self.source, self.args.database, self.args.today
            )
        self._maintain()
        served = summarize_deployment(deployed).orderBy("report", "component", "side")
        for line in [served.columns, *served.collect()]:
            print(*("-" if value is None else value for value in line), sep="\t")

    def backfill(self) -> None:
        """Replace the stable tables by the history up to, not including, yesterday."""
        self._maintain(
            lambda tables: tables.backfill(self.start, self.today, self.grain)
        )

    def load_day(self) -> None:
        """Put yesterday into the stable tables. Run it every morning; a rerun is harmless."""
        self._maintain(lambda tables: tables.load_day(self.today))

    def refresh_live(self) -> None:
        """Recompute the dates that are not stable yet. Run it every quarter of an hour."""
        self._maintain(lambda tables: tables.refresh_after_cutover(self.today))

    def keep_live(self) -> None:
        """Stay running, and do what refresh-live does at each trigger that finds new pings."""
        folder = f"{self.output}/streams/live_{self.args.report or 'reports'}"
        self._maintain()
        self._run(LiveReports(self.source, folder, self._tables(), self.args.today))

    def run_due(self) -> None:
        """Run the loads that are due and a live refresh. It is all that a scheduler has to call."""
        time = self.args.at or datetime.now(timezone.utc)
        self._maintain(lambda tables: tables.run_due_jobs(time))

    def catch_up(self) -> None:
        """Load the dates through yesterday that the stable tables lack."""
        self._maintain(lambda tables: tables.catch_up(self.start, self.today))

    def restate(self) -> None:
        """Recompute the stored runs for which a live ping table has pings that stable lacks."""
        restate(self._tables(), DateRange(self.start, self.today - DAY))
        self._maintain()

    def superseded(self) -> None:
        """List the folders of replaced report tables, which can go once no query reads them."""
        for tables in self._tables():
            for path in (
                tables.stable_versions.superseded() + tables.live.versions.superseded()
            ):
                print(path)

    def ingest(self) -> None:
        """Decode the new raw uploads into typed pings, and quarantine the invalid ones."""
        uploads = self.source.table("migration_uploads")
        UploadTables(self.spark, f"{self.output}/uploads").ingest(uploads)

    def promote(self) -> None:
        """Keep a table of all migration pings: the stable ones, completed from the live table."""
        PingTable(self.spark, f"{self.output}/migration_pings").promote(
            self.source, self.today
        )

    def close(self) -> None:
        """Add uploads and late pings of every kind to the ping tables, and correct the reports."""
        run_nightly_close(self.source, self.output, self.today)

    def merge_clients(self) -> None:
        """Fold the stable pings of the days not merged yet into the table with a row per client."""
        table = ClientStatusTable(self.spark, f"{self.output}/client_status")
        table.catch_up(self.source, self.today)

    def stream(self) -> None:
        """Run a streaming job, resuming from its checkpoint in the output folder."""
        job = _bind_matching_args(STREAMS[self.args.name], today=self.args.today)
        self._run(job(self.source, f"{self.output}/streams/{self.args.name}"))

    def query(self) -> None:
        """Run a ready-made query, and write its result to a new folder inside the output folder."""
        dates = {"start": self.start, "today": self.today, "cutoff": self.args.cutoff}
        query = _bind_matching_args(QUERIES[self.args.name], **dates)
        query(self.spark, self.args.input).write.parquet(
            f"{self.output}/{self.args.name}.parquet"
        )

    def _tables(self) -> list[ReportTables]:
        return [
            ReportTables(r, self.source, self.output)
            for r in select_reports(self.args.report)
        ]

    def _maintain(self, *jobs: Callable[[ReportTables], object]) -> None:
        """Run the jobs on each chosen report, then point its views in the catalog at the result."""

        def maintain(tables: ReportTables) -> None:
            for job in (*jobs, self._register):
                job(tables)

        run_concurrently(
            self.spark, *(partial(maintain, tables) for tables in self._tables())
        )

    def _register(self, tables: ReportTables) -> None:
        if self.args.database:
            register(tables, self.args.database)

    def _run(self, job: StreamJob) -> None:
        job.start(None if self.args.once else self.args.every).awaitTermination()


def _build_selection(args: argparse.Namespace) -> Selection:
    """The chosen result sets. Components without a report mean every report that has them."""
    if not args.component:
        return {report.name: None for report in select_reports(args.report)}
    selection = (
        {args.report: args.component}
        if args.report
        else build_component_selection(args.component)
    )
    for name, component in product(selection, args.component):
        select_reports(name, component)
    return selection


def _utc_time(text: str) -> datetime:
    time = datetime.fromisoformat(text)
    return time if time.tzinfo else time.replace(tzinfo=timezone.utc)


def _bind_matching_args(function: Callable, **values) -> Callable:
    """``function`` with those of the ``values`` filled in that it has parameters for."""
    taken = inspect.signature(function).parameters
    return partial(
        function, **{name: value for name, value in values.items() if name in taken}
    )


def _build_parser() -> argparse.ArgumentParser:
    common, legacy, reports, grain, trigger = (
        argparse.ArgumentParser(add_help=False, argument_default=argparse.SUPPRESS)
        for _ in range(5)
    )
    day = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    common.add_argument("--input", required=True, help="folder with the input tables")
    common.add_argument(
        "--output", required=True, help="folder in which the tables are kept"
    )
    common.add_argument("--today", help="default: the current UTC date", **day)
    common.add_argument(
        "--start", help=f"start of the history; default: {HISTORY_START}", **day
    )
    common.add_argument(
        "--verbose", action="store_true", help="print the plan of each report run"
    )
    legacy.add_argument(
        "--legacy-app",
        nargs=3,
        metavar=("NAME", "OS", "CHANNEL"),
        help="how core pings identify the app that users are leaving",
    )
    reports.add_argument("--report", help=f"only this one of: {', '.join(REPORTS)}")
    reports.add_argument(
        "--database", help="also publish the views in this catalog database"
    )
    grain.add_argument(
        "--grain",
        choices=[choice.value for choice in Grain],
        help="count a client once in the whole back-fill (the default), or once per day",
    )
    trigger.add_argument(
        "--every", help=f"time between triggers; default: {PRODUCTION_TRIGGER_INTERVAL}"
    )
    trigger.add_argument(
        "--once", action="store_true", help="process what has arrived, then stop"
    )
    trigger.add_argument(
        "--files-per-batch", type=int, help="take a backlog in smaller batches"
    )

    parser = argparse.ArgumentParser(
        prog="pingtally", description="Reports over migration pings."
    )
    parser.set_defaults(today=None, start=HISTORY_START, verbose=False, legacy_app=())
    parser.set_defaults(
        report=None, component=None, database=None, grain=Grain.RANGE.value
    )
    parser.set_defaults(
        every=PRODUCTION_TRIGGER_INTERVAL, once=False, files_per_batch=None
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable, *options: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        about = command.__doc__
        sub = subparsers.add_parser(
            name, parents=[common, *options], help=about, description=about
        )
        sub.set_defaults(command=command)
        return sub

    deploying = add(Commands.deploy, legacy, reports, grain)
    deploying.add_argument(
        "--component", action="append", help="only this one; can be repeated"
    )
    add(Commands.backfill, legacy, reports, grain)
    add(Commands.load_day, legacy, reports)
    add(Commands.refresh_live, legacy, reports)
    add(Commands.keep_live, legacy, reports, trigger)
    running = add(Commands.run_due, legacy, reports)
    running.add_argument(
        "--at", type=_utc_time, help="ISO time, by default in UTC; default: now"
    )
    add(Commands.catch_up, legacy, reports)
    add(Commands.restate, legacy, reports)
    add(Commands.superseded)
    add(Commands.ingest)
    add(Commands.promote)
    add(Commands.close, legacy)
    add(Commands.merge_clients)
    add(Commands.stream, legacy, trigger).add_argument("name", choices=STREAMS)
    querying = add(Commands.query, legacy)
    querying.add_argument("name", choices=QUERIES, metavar="NAME", help="%(choices)s")
    querying.add_argument(
        "--cutoff", default=CUTOFF, help="models learn before this date", **day
    )
    return parser
