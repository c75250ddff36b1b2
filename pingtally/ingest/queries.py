"""Ingestion jobs that read a folder of input tables and write to a scratch folder."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pingtally.dates import TODAY
from pingtally.functions import metrics
from pingtally.ingest.long_table import component_rows
from pingtally.ingest.ping_table import PROMOTION, PingTable
from pingtally.ingest.uploads import ACCEPTED, UploadTables, find_unknown_metrics
from pingtally.sinks.scratch import create_scratch_folder
from pingtally.sinks.tables import write_new_table
from pingtally.sources.pings import PingSource
from pingtally.sources.schemas import COMPONENTS


def component_unpivot(
    spark: SparkSession,
    folder: str,
    components: Sequence[str] = COMPONENTS,
    today: date = TODAY,
) -> DataFrame:
    """Write the pings as a long table with one row per ping and component, and return it."""
    rows = component_rows(PingSource(spark, folder).unified(today), components)
    return write_new_table(
        rows, f"{create_scratch_folder(spark)}/component_rows", "date"
    )


def ingest_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Load or quarantine each raw upload, and return its status and summary metrics."""
    tables = UploadTables(spark, create_scratch_folder(spark))
    tables.ingest(PingSource(spark, folder).table("migration_uploads"))
    failed_count = F.when(
        F.col("status") == ACCEPTED, F.bit_count(metrics.failed_mask())
    )
    return tables.read().select(
        "upload_id",
        "status",
        "client_info.client_id",
        failed_count.alias("failed_components"),
        F.greatest(*map(metrics.duration, COMPONENTS)).alias("longest_duration"),
    )


def upload_metric_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Find metrics that clients send but no report covers, such as those of a new component."""
    return find_unknown_metrics(PingSource(spark, folder).table("migration_uploads"))


def promote_live_pings(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Backfill a copy of the stable pings from the live table, and flag the inserted rows."""
    source = PingSource(spark, folder)
    table = PingTable(spark, f"{create_scratch_folder(spark)}/migration_pings")
    table.promote(source, today)
    return table.read().select(
        "date",
        "document_id",
        "submission_timestamp",
        "client_info.client_id",
        F.col("batch").startswith(PROMOTION).alias("inserted"),
    )
