"""A status table with one row per client, updated incrementally from batches of pings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pingtally.dates import DAY, DateRange
from pingtally.functions import component_sets
from pingtally.functions.metrics import failed_mask
from pingtally.operators.clients import filter_identified_clients
from pingtally.operators.joins import broadcast_if_small
from pingtally.sinks.scratch import working_tables
from pingtally.sinks.upserts import UpsertTable
from pingtally.sources.pings import STABLE, PingSource

_WATERMARK_PREFIX = "stable through "
_STORED_SCHEMA = (
    "client_id string, first_seen timestamp, last_seen timestamp, last_document_id string, "
    "last_build string, pings bigint, failed int"
)


class ClientStatusTable:
    """Migration status per client, stored as running aggregates so pings are never reread."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = UpsertTable(spark, path, _STORED_SCHEMA, key="client_id")

    def merge(self, pings: DataFrame, batch: str) -> bool:
        """Merge a batch of migration pings. Return False if that batch name was already merged.

        Only clients in the batch are upserted. The merged batch names are committed together with
        the rows, so an interrupted merge leaves the previous table version in use and is safe to
        retry.
        """
        merged_batches = self.table.notes().get("batches", [])
        if batch in merged_batches:
            return False
        with working_tables(pings.sparkSession) as materialize:
            updates_df = materialize(_merge_statuses(_status_per_ping(pings)))
            client_ids_df = broadcast_if_small(
                updates_df.select("client_id"), 32 + F.octet_length("client_id")
            )
            merged_df = _merge_statuses(
                self.table.read(client_ids_df).unionByName(updates_df)
            )
            self.table.upsert(
                merged_df, len(merged_batches), batches=[*merged_batches, batch]
            )
        return True

    def catch_up(self, source: PingSource, today: date) -> bool:
        """Merge stable pings after the last watermark, through yesterday, as a single batch."""
        batches = self.table.notes().get("batches", [])
        watermarks = [
            name.removeprefix(_WATERMARK_PREFIX)
            for name in batches
            if name.startswith(_WATERMARK_PREFIX)
        ]
        date_range = DateRange(
            date.fromisoformat(max(watermarks)) + DAY if watermarks else None,
            today - DAY,
        )
        if date_range.first and date_range.first > date_range.last:
            return False
        return self.merge(
            source.pings("migration", STABLE, [date_range]),
            f"{_WATERMARK_PREFIX}{date_range.last}",
        )

    def read(self) -> DataFrame:
        """Return each client's activity summary, latest build, cumulative failures and outcome."""
        return self.table.read().select(
            "client_id",
            "first_seen",
            "last_seen",
            "pings",
            "last_build",
            component_sets.names("failed").alias("failed_components"),
            component_sets.outcome("failed").alias("outcome"),
        )


def _status_per_ping(pings: DataFrame) -> DataFrame:
    return filter_identified_clients(pings).select(
        "client_info.client_id",
        F.col("submission_timestamp").alias("first_seen"),
        F.col("submission_timestamp").alias("last_seen"),
        F.col("document_id").alias("last_document_id"),
        F.col("client_info.app_build").alias("last_build"),
        F.lit(1).alias("pings"),
        failed_mask().alias("failed"),
    )


def _merge_statuses(status_df: DataFrame) -> DataFrame:
    return (
        status_df.groupBy("client_id")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max(F.struct("last_seen", "last_document_id", "last_build")).alias(
                "last"
            ),
            F.sum("pings").alias("pings"),
            F.bit_or("failed").alias("failed"),
        )
        .select("client_id", "first_seen", "last.*", "pings", "failed")
    )
