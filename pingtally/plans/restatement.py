"""Restate stored reports for late-arriving pings found in a live table but not the stable one."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from pingtally.concurrency import run_concurrently
from pingtally.dates import DateRange, merge_into_ranges
from pingtally.functions.time import date_within, submission_date
from pingtally.operators.documents import (
    DOCUMENT_DATE_KEY,
    collect_distinct_dates,
    find_missing_rows,
)
from pingtally.plans.materialize import ReportTables
from pingtally.sinks.scratch import checkpointed
from pingtally.sinks.tables import generate_batch_name
from pingtally.sources.pings import LIVE, STABLE, PingSource

RESTATEMENT_JOB = "restatement"


@dataclass(frozen=True, kw_only=True)
class _SourceWithLatePings(PingSource):
    late: Mapping[str, DataFrame]

    def pings(self, kind: str, side: str, within: Sequence[DateRange]) -> DataFrame:
        late_pings = self.late[kind].filter(date_within("date", within)).drop("date")
        return super().pings(kind, side, within).unionByName(late_pings)


def find_late_pings(
    source: PingSource, date_range: DateRange, kind: str = "migration"
) -> DataFrame:
    """Return the earliest live row for each (date, document ID) missing from the stable table.

    The live table holds only a few dates, so the stable table scan is limited to those dates.
    """
    live_pings = source.pings(kind, LIVE, [date_range]).select(submission_date(), "*")
    stable_pings = source.pings(
        kind, STABLE, merge_into_ranges(collect_distinct_dates(live_pings))
    )
    return find_missing_rows(
        live_pings,
        stable_pings.select(submission_date(), "document_id"),
        DOCUMENT_DATE_KEY,
    )


def restate(reports: Sequence[ReportTables], date_range: DateRange) -> list[date]:
    """Recompute stored runs with late pings in ``date_range``, and return those pings' dates.

    All reports must share a source, because late pings are detected once for all of them. A late
    ping within a single-run backfill causes the whole backfill to be recomputed as a single run.
    """
    source = reports[0].source
    signature = generate_batch_name(RESTATEMENT_JOB)
    kinds = {kind for tables in reports for kind in tables.report.kinds}
    late_pings_by_kind = {
        kind: checkpointed(find_late_pings(source, date_range, kind)) for kind in kinds
    }
    dates_by_kind = {
        kind: collect_distinct_dates(pings)
        for kind, pings in late_pings_by_kind.items()
    }
    combined_source = _SourceWithLatePings(
        source.spark, source.folder, source.legacy_app, late=late_pings_by_kind
    )

    def recompute_report(tables: ReportTables) -> None:
        affected_dates = (
            day for kind in tables.report.kinds for day in dates_by_kind[kind]
        )
        tables.recompute(combined_source, dict.fromkeys(affected_dates, signature))

    run_concurrently(
        source.spark, *(partial(recompute_report, tables) for tables in reports)
    )
    return sorted(set().union(*dates_by_kind.values()))
