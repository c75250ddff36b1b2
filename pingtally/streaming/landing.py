"""Streaming jobs that ingest pings into landing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pingtally.ingest.ping_table import PingTable
from pingtally.ingest.uploads import UploadTables, repartition_if_needed
from pingtally.sources.pings import PingSource
from pingtally.streaming.jobs import StreamJob


class PingDeduplication(StreamJob):
    """Ingests migration pings, deduplicating by document ID within each date.

    Each batch is checked against the IDs already in the target table for the same dates. This
    catches duplicates however far apart they arrive, without accumulating streaming state.
    """

    def __init__(self, source: PingSource, folder: str):
        super().__init__(source, folder)
        self.table = PingTable(self.spark, f"{folder}/pings")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.add_documents(batch_df, "stream")

    def read(self) -> DataFrame:
        return self.table.read()


class UploadIngestion(StreamJob):
    """Decodes raw uploads as they arrive. Each is either ingested or quarantined exactly once."""

    def __init__(self, source: PingSource, folder: str):
        super().__init__(source, folder)
        self.tables = UploadTables(self.spark, f"{folder}/uploads")

    def stream(self) -> DataFrame:
        return self.source.stream("migration_uploads")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.tables.write_batch(repartition_if_needed(batch_df), batch_id)

    def read(self) -> DataFrame:
        return self.tables.read()
