"""Refresh a deployment's live tables as new pings arrive."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pingtally.concurrency import run_concurrently
from pingtally.dates import DateRange, current_date
from pingtally.functions.time import submission_date
from pingtally.plans.materialize import ReportTables
from pingtally.sinks.tables import LandingTable
from pingtally.sources.pings import PING_KINDS, LIVE, PingSource
from pingtally.sources.schemas import TABLE_SCHEMAS, extend_schema
from pingtally.streaming.jobs import StreamJob


@dataclass(frozen=True, kw_only=True)
class _StreamedPingSource(PingSource):
    """A ``PingSource`` that reads live pings from the stream's landing table."""

    landed: LandingTable

    def pings(
        self, kind: str, table_type: str, date_ranges: Sequence[DateRange]
    ) -> DataFrame:
        if table_type != LIVE:
            return super().pings(kind, table_type, date_ranges)
        df = self.landed.read(
            day for date_range in date_ranges for day in date_range.dates()
        )
        return df.filter(F.col("kind") == kind).select(f"{kind}.*")


class LiveReports(StreamJob):
    """Keeps deployed reports up to date without an external scheduler.

    A single stream reads the three live ping tables and writes each batch to a date-partitioned
    landing table. Each report is then recomputed for its live dates, reading only those partitions.
    """

    def __init__(
        self,
        source: PingSource,
        folder: str,
        reports: Sequence[ReportTables],
        today: date | None = None,
    ):
        super().__init__(source, folder)
        ping_schemas = {kind: TABLE_SCHEMAS[f"{kind}_{LIVE}"] for kind in PING_KINDS}
        schema = extend_schema(
            StructType.fromDDL("date date, kind string"), **ping_schemas
        )
        self.landed = LandingTable(self.spark, f"{folder}/pings", schema)
        self.today = today
        streamed_source = _StreamedPingSource(
            self.spark, source.folder, source.legacy_app, landed=self.landed
        )
        self.reports = [
            ReportTables(tables.report, streamed_source, tables.output)
            for tables in reports
        ]

    def stream(self) -> DataFrame:
        def read_stream(kind: str) -> DataFrame:
            columns = (
                submission_date(),
                F.lit(kind).alias("kind"),
                F.struct("*").alias(kind),
            )
            return self.source.stream(f"{kind}_{LIVE}").select(*columns)

        return reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True),
            map(read_stream, PING_KINDS),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.landed.write_batch(batch_df, batch_id)
        today = self.today or current_date()

        def refresh_report(tables: ReportTables) -> None:
            tables.refresh_after_cutover(today)
            tables.publish()

        run_concurrently(
            self.spark, *(partial(refresh_report, tables) for tables in self.reports)
        )
