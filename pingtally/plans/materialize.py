"""Materialized report tables and the jobs that keep them up to date.

Historical data does not change, so it is computed once into a *stable* table and extended daily.
Only the small *live* table is recomputed during the day, and a view unions the two. Dashboard
queries therefore never scan the ping history.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import replace
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame

from pingtally.concurrency import run_concurrently
from pingtally.dates import DAY, DateRange, merge_into_ranges
from pingtally.plans.catalog import Report, RunContext
from pingtally.plans.storage import LiveTable, StableTable, get_served_slices
from pingtally.plans.views import ReportViews
from pingtally.reports.grain import Grain
from pingtally.sinks.files import Folder
from pingtally.sinks.versions import Share, TableVersions
from pingtally.sources.pings import LIVE, STABLE, PingSource

_log = logging.getLogger(__name__)

# Job names recorded in the load marker of each loaded date.
BACKFILL = "backfill"
DAILY_LOAD = "daily_load"
CATCH_UP = "catch_up"

# The value written to load markers: one for all dates in a load, or one per date.
Signature = str | Mapping[date, str]

# Delay between the end of a day and its load, giving its pings time to reach the stable tables.
LOAD_DELAY = timedelta(hours=5, minutes=20)


class ReportTables:
    """A report's stable and live tables, stored under ``<output>/<report name>``.

    Every job finishes by syncing the report's published views with storage, even on failure.
    """

    def __init__(self, report: Report, source: PingSource, output: str):
        self.report = report
        self.source = source
        self.output = output
        self.spark = source.spark
        folder = Folder(self.spark, f"{output}/{report.name}")
        self.stable_versions = TableVersions(
            Folder(self.spark, folder.join(STABLE)), report.parts
        )
        self.live = LiveTable(self.spark, folder.join(LIVE), report)
        self.views = ReportViews(
            self.spark,
            report,
            folder,
            lambda: get_served_slices(self.stable_tables(), self.live),
        )

    def stable_tables(self) -> list[StableTable]:
        """Return the stable tables: just one, unless some components were deployed separately."""
        shares = self.stable_versions.shares()
        return [StableTable(self.spark, share, self.live.schema) for share in shares]

    @property
    def stable(self) -> StableTable:
        """The stable table of the latest deployment."""
        return self.stable_tables()[-1]

    def history(self) -> DataFrame:
        """Return the stable rows plus live rows for all other dates, labeled by ``side``."""
        return self.views.rows()

    def publish(self, component: str | None = None) -> DataFrame:
        """Publish and return the history as the view ``<report>`` or ``<report>_<component>``."""
        return self.views.publish(component)

    def deploy(
        self,
        start: date,
        today: date,
        grain: Grain = Grain.RANGE,
        components: Sequence[str] | None = None,
    ) -> None:
        """Rebuild both tables from scratch for the given ``components``, or all by default.

        The backfill, yesterday's load and today's live refresh run concurrently, and are committed
        only when all three succeed. Other components are neither recomputed nor rewritten.
        """
        parts = list(components or self.report.parts)
        with (
            self.views.following(),
            self.live.versions.replacement(parts) as live_path,
            self._new_stable(
                backfill_run := self._backfill_run(start, today, grain), parts
            ) as stable_table,
        ):
            run_concurrently(
                self.spark,
                lambda: self._load(backfill_run, stable_table, BACKFILL),
                lambda: self._load(
                    self._daily_run([today - DAY]), stable_table, DAILY_LOAD
                ),
                lambda: self.live.write(
                    self._compute(self._live_run([today]), parts), live_path
                ),
            )

    def backfill(self, start: date, today: date, grain: Grain = Grain.RANGE) -> None:
        """Rebuild the stable tables from ``start`` up to, but not including, yesterday."""
        run = self._backfill_run(start, today, grain)
        with (
            self.views.following(),
            self._new_stable(run, self._deployed_parts()) as table,
        ):
            self._load(run, table, BACKFILL)

    def load_day(self, today: date) -> None:
        """Load yesterday into the stable tables, overwriting any earlier load of that date."""
        self.load_dates([today - DAY], DAILY_LOAD)

    def load_dates(self, dates: Sequence[date], job: str) -> None:
        """Load the given dates in one Spark job per table, computing each date independently."""
        with self.views.following():
            for table in self.stable_tables():
                self._load_runs(self.source, dates, table, job)

    def catch_up(
        self, start: date | None, today: date, job: str = CATCH_UP
    ) -> list[date]:
        """Load every date through yesterday that is not marked complete, and return those dates.

        If ``start`` is None, each table starts from its own earliest date.
        """
        loaded_dates = set()
        with self.views.following():
            for table in self.stable_tables():
                first_date = start or min(table.dates(), default=today - DAY)
                missing_dates = set(DateRange(first_date, today - DAY).dates()) - set(
                    table.loads()
                )
                self._load_runs(self.source, missing_dates, table, job)
                loaded_dates |= missing_dates
        return sorted(loaded_dates)

    def refresh_live(
        self, today: date, since: date | None = None, before: datetime | None = None
    ) -> None:
        """Overwrite the live table with results for today, or for ``since`` through today."""
        self._refresh(DateRange(min(since or today, today), today).dates(), before)

    def refresh_live_at(self, run_time: datetime) -> None:
        """Run ``refresh_live`` for the UTC date of ``run_time``, with pings submitted before it."""
        self.refresh_live(_utc_date(run_time), before=run_time)

    def refresh_after_cutover(
        self, today: date, before: datetime | None = None
    ) -> None:
        """Refresh the live table for today and every date that a stable table has not yet loaded.

        This covers the gap between midnight and yesterday's load, as well as any missed loads.
        """
        pending_dates = {today}
        for table in self.stable_tables():
            stored_dates = table.dates()
            pending_dates |= set(
                DateRange(min(stored_dates, default=today), today).dates()
            ) - set(stored_dates)
        self._refresh(pending_dates, before)

    def run_due_jobs(self, run_time: datetime) -> None:
        """Load the missing dates due at ``run_time``, then refresh live data for later dates."""
        self.catch_up(None, _utc_date(run_time - LOAD_DELAY), DAILY_LOAD)
        self.refresh_after_cutover(_utc_date(run_time), before=run_time)

    def recompute(self, source: PingSource, signatures: Mapping[date, str]) -> None:
        """Recompute from ``source`` each stored run whose load markers differ from ``signatures``.

        Runs keep their date ranges, which preserves each date's grain. Recomputed dates are marked
        with their signatures, so reruns skip completed work and resume after an interruption.
        """
        with self.views.following():
            for table in self.stable_tables():
                backfill_dates, current_markers = table.of_one_run, table.loads()
                expected_markers = (
                    dict.fromkeys(backfill_dates, BACKFILL) | current_markers
                )
                stored_dates = {*backfill_dates, *table.dates()}
                expected_markers |= {
                    day: marker
                    for day, marker in signatures.items()
                    if day in stored_dates
                }
                stale_dates = {
                    day
                    for day, marker in expected_markers.items()
                    if current_markers.get(day) != marker
                }
                self._load_runs(source, stale_dates, table, expected_markers)

    def _load_runs(
        self,
        source: PingSource,
        dates: Collection[date],
        table: StableTable,
        signature: Signature,
    ) -> None:
        """Load the runs covering ``dates``: a range backfill in full, other dates at day grain."""
        daily_dates = set(dates).difference(table.of_one_run)
        if daily_dates != set(dates):
            self._load(
                RunContext(source, STABLE, merge_into_ranges(table.of_one_run)),
                table,
                signature,
            )
        self._load(
            replace(self._daily_run(daily_dates), source=source), table, signature
        )

    def _load(self, run: RunContext, table: StableTable, signature: Signature) -> None:
        """Overwrite the run's date partitions in a stable table, then mark them complete."""
        if dates := run.dates():
            table.replace_dates(self._compute(run, table.parts), dates)
            table.mark(
                {
                    day: signature if isinstance(signature, str) else signature[day]
                    for day in dates
                }
            )

    def _refresh(self, dates: Collection[date], before: datetime | None) -> None:
        parts = self._deployed_parts()
        with self.views.following(), self.live.versions.replacement(parts) as path:
            self.live.write(self._compute(self._live_run(dates, before), parts), path)

    def _compute(self, run: RunContext, parts: Sequence[str]) -> DataFrame:
        formatted_ranges = ", ".join(
            f"{date_range.first} to {date_range.last}" for date_range in run.within
        )
        _log.info(
            "%s: computing %s from the %s pings",
            self.report.name,
            formatted_ranges,
            run.side,
        )
        report_df = self.report.compute(replace(run, components=parts))
        if _log.isEnabledFor(logging.DEBUG):
            report_df.explain("formatted")
        return report_df

    def _deployed_parts(self) -> list[str]:
        return [part for share in self.stable_versions.shares() for part in share.parts]

    @contextmanager
    def _new_stable(
        self, backfill_run: RunContext, parts: list[str]
    ) -> Iterator[StableTable]:
        (date_range,) = backfill_run.within
        run_bounds = (
            [str(date_range.first), str(date_range.last)]
            if backfill_run.grain is Grain.RANGE
            else []
        )
        with self.stable_versions.replacement(parts, one_run=run_bounds) as path:
            yield StableTable(self.spark, Share(path, parts, {}), self.live.schema)

    def _backfill_run(self, start: date, today: date, grain: Grain) -> RunContext:
        return RunContext(
            self.source, STABLE, [DateRange(start, today - 2 * DAY)], grain=grain
        )

    def _daily_run(self, dates: Collection[date]) -> RunContext:
        return RunContext(
            self.source, STABLE, merge_into_ranges(dates), grain=Grain.DAY
        )

    def _live_run(
        self, dates: Collection[date], before: datetime | None = None
    ) -> RunContext:
        return RunContext(
            self.source, LIVE, merge_into_ranges(dates), before, Grain.DAY
        )


def _utc_date(run_time: datetime) -> date:
    if run_time.tzinfo is None:
        raise ValueError("the time of a job needs a time zone")
    return run_time.astimezone(timezone.utc).date()
