"""Nightly close: promote pings to the stable tables and recompute the affected reports."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingtally.concurrency import run_concurrently
from pingtally.ingest.ping_table import PingTable
from pingtally.ingest.uploads import ACCEPTED, UploadTables
from pingtally.plans.catalog import REPORTS
from pingtally.plans.materialize import ReportTables
from pingtally.sources.pings import PING_KINDS, STABLE, PingSource

CLOSE_JOB = "close"


@dataclass(frozen=True, kw_only=True)
class ClosedPingSource(PingSource):
    """A ping source that reads stable pings from the tables written by the nightly close."""

    output: str

    def path(self, name: str) -> str:
        kind, _, side = name.partition("_")
        return f"{self.output}/{kind}_pings" if side == STABLE else super().path(name)


def run_nightly_close(source: PingSource, output: str, today: date) -> None:
    """Merge accepted uploads and late-arriving pings dated before ``today`` into a deployment.

    Each report date's load marker records how many batches had been added to its pings when it was
    computed. Only runs containing a date with new batches are recomputed, so the close is
    idempotent and resumes after an interruption. Live tables are not modified.
    """
    spark = source.spark
    closed_source = ClosedPingSource(
        spark, source.folder, source.legacy_app, output=output
    )

    def promote_pings(kind: str) -> Counter[date]:
        table = PingTable(spark, closed_source.path(f"{kind}_{STABLE}"), kind)
        table.promote(
            source,
            today,
            _read_accepted_uploads(source, output) if kind == "migration" else None,
        )
        return table.additions()

    counts_by_kind = dict(
        zip(
            PING_KINDS,
            run_concurrently(spark, *(partial(promote_pings, k) for k in PING_KINDS)),
        )
    )

    def recompute_report(name: str) -> None:
        batch_counts = sum(
            (counts_by_kind[kind] for kind in REPORTS[name].kinds), Counter()
        )
        signatures = {
            day: f"{CLOSE_JOB}-{count}" for day, count in batch_counts.items()
        }
        ReportTables(REPORTS[name], source, output).recompute(closed_source, signatures)

    run_concurrently(spark, *(partial(recompute_report, name) for name in REPORTS))


def _read_accepted_uploads(source: PingSource, output: str) -> DataFrame:
    uploads = UploadTables(source.spark, f"{output}/uploads")
    uploads.ingest(source.table("migration_uploads"))
    return uploads.read().filter(F.col("status") == ACCEPTED)
