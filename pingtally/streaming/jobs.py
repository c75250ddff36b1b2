"""Base classes for the streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from functools import partial
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pingtally.concurrency import run_concurrently
from pingtally.sinks.tables import DatedTable, LandingTable
from pingtally.sources.pings import PingSource

PRODUCTION_TRIGGER_INTERVAL = "15 minutes"


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under ``folder``.

    On restart Spark replays the unfinished micro-batch with the same batch ID. Since ``store`` is
    idempotent, a new job on the same folder safely resumes where the previous one stopped.
    """

    output_mode = "append"

    # Ping fields to read; empty means all. Spark cannot infer which fields ``store`` will use.
    fields: tuple[str, ...] = ()

    def __init__(self, source: PingSource, folder: str):
        self.source = source
        self.spark = source.spark
        self.folder = folder
        self.checkpoint = f"{folder}/checkpoint"

    def stream(self) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to ``store``."""
        return self.source.stream("migration_live", *self.fields)

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the tables. Must be idempotent, even after a partial write."""

    def start(self, every: str | None = PRODUCTION_TRIGGER_INTERVAL) -> StreamingQuery:
        """Start the query with trigger interval ``every``. If None, process available data and stop."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.stream()
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.checkpoint)
            .foreachBatch(self.store)
            .trigger(**trigger)
            .start()
        )

    def drain(self) -> Self:
        """Process all data that has arrived since the last run, then stop."""
        self.start(every=None).awaitTermination()
        return self


class SummarizingJob(StreamJob):
    """Maintains a date-partitioned report, keeping state in tables rather than on the executors.

    Each micro-batch is reduced to partial aggregates, which are written under its batch ID. The
    affected dates are then recomputed from their aggregates. Both steps are idempotent, the cost of
    a trigger depends only on the dates it affects, and pings can arrive arbitrarily late.
    """

    schema: str

    def __init__(self, source: PingSource, folder: str):
        super().__init__(source, folder)
        self.table = DatedTable(self.spark, f"{folder}/report", self.schema)

    @abstractmethod
    def summarize(self, batch_df: DataFrame) -> dict[str, DataFrame]:
        """Return a batch's partial aggregates by name, with the report ``date`` each row affects."""

    @abstractmethod
    def merge(self, **summaries: DataFrame) -> DataFrame:
        """Merge all partial aggregates for a set of dates into report rows."""

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        summaries = self.summarize(batch_df)
        tables = {
            name: LandingTable(self.spark, f"{self.folder}/{name}", df.schema)
            for name, df in summaries.items()
        }
        writes = (
            partial(tables[name].write_batch, summaries[name], batch_id)
            for name in tables
        )
        dates = sorted(set().union(*run_concurrently(self.spark, *writes)))
        report_df = self.merge(
            **{name: tables[name].read(dates).drop("batch") for name in tables}
        )
        self.table.replace_dates(report_df, dates)

    def read(self) -> DataFrame:
        return self.table.read()
