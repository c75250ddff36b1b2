"""A date-partitioned ping table that deduplicates inserts by date and document ID."""

from __future__ import annotations

from collections import Counter
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from pingtally.dates import DAY, DateRange
from pingtally.functions.time import submission_date, time_within
from pingtally.operators.documents import DOCUMENT_DATE_KEY, get_earliest_rows
from pingtally.sinks.tables import LandingTable, ParquetTable
from pingtally.sources.pings import FILE_LISTING_SCHEMA, LIVE, STABLE, PingSource
from pingtally.sources.schemas import TABLE_SCHEMAS, extend_schema

HISTORY = "history"
LATE_HISTORY = "late_history"
PROMOTION = "promotion"
_STARTED_MARKER = "_STARTED"


class PingTable(LandingTable):
    """Full ping records of a single kind, partitioned by submission date."""

    def __init__(self, spark: SparkSession, path: str, kind: str = "migration"):
        self.kind = kind
        self.ping_schema = TABLE_SCHEMAS[f"{kind}_{STABLE}"]
        super().__init__(spark, path, extend_schema(self.ping_schema, date=DateType()))
        self.taken_files = ParquetTable(
            spark, f"{path}/_input/files", FILE_LISTING_SCHEMA
        )

    def start_from(self, history: DataFrame) -> None:
        """Load historical pings without deduplicating, unless the table is already initialized."""
        if not self.folder.has(_STARTED_MARKER):
            self.write_batch(history.select(submission_date(), "*"), HISTORY)
            self.folder.touch(_STARTED_MARKER)

    def add_documents(self, pings: DataFrame, job_name: str) -> list[date]:
        """Insert the earliest row for each date and document ID not already in the table."""
        return self.add_missing(
            pings.select(submission_date(), "*"), DOCUMENT_DATE_KEY, job_name
        )

    def follow_stable(self, source: PingSource) -> None:
        """Copy the stable input on the first run, then load new or changed files incrementally."""
        listing = source.files(f"{self.kind}_{STABLE}")
        new_files = listing.join(
            self.taken_files.read(), listing.columns, "left_anti"
        ).collect()
        pings = self._scan(*(file.path for file in new_files)).select(
            *self.ping_schema.names
        )
        if new_files and self.folder.has(_STARTED_MARKER):
            self.add_documents(pings, LATE_HISTORY)
        self.start_from(pings)
        if new_files:
            processed_files = self.spark.createDataFrame(
                new_files, FILE_LISTING_SCHEMA
            ).coalesce(1)
            processed_files.write.mode("append").parquet(self.taken_files.folder.path)

    def promote(
        self, source: PingSource, today: date, uploads: DataFrame | None = None
    ) -> list[date]:
        """Sync the stable input, then add missing pings from the live table or decoded ``uploads``.

        Only days before ``today`` are promoted. Timestamp ties go to the live row, then to the
        smallest ``upload_id``. Returns the dates that received promoted rows.
        """
        self.follow_stable(source)
        completed_days = [DateRange.through(today - DAY)]
        pings = source.pings(self.kind, LIVE, completed_days)
        if uploads is not None:
            uploads = uploads.filter(
                time_within("submission_timestamp", completed_days)
            )
            combined = pings.unionByName(
                uploads.select(*pings.columns, "upload_id"), True
            )
            order = F.struct("submission_timestamp", "upload_id")
            earliest = get_earliest_rows(
                combined.select(submission_date(), "*"), DOCUMENT_DATE_KEY, order
            )
            pings = earliest.select(*pings.columns)
        return self.add_documents(pings, PROMOTION)

    def additions(self) -> Counter[date]:
        """Count the batches added to each date since the initial load."""
        return Counter(day for day, batch in self.batches() if batch != HISTORY)
