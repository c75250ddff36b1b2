"""Sessionize migration pings into bursts to detect clients stuck in a retry loop."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pingtally.functions.metrics import failed_mask
from pingtally.functions.time import (
    MINUTE_SECONDS,
    date_of,
    add_seconds,
    utc_date,
    utc_floor,
)
from pingtally.operators.clients import filter_identified_clients
from pingtally.operators.documents import collect_distinct_dates
from pingtally.operators.joins import broadcast_if_small
from pingtally.sinks.scratch import working_tables
from pingtally.sinks.tables import DatedTable, SnapshotTable
from pingtally.sources.pings import PingSource
from pingtally.streaming.jobs import StreamJob

GAP_SECONDS = 30 * MINUTE_SECONDS

_SCHEMA = (
    "date date, client_id string, burst_start timestamp, burst_end timestamp, "
    "pings bigint, failed_pings bigint"
)


def build_partial_bursts(pings_df: DataFrame) -> DataFrame:
    """Pre-aggregate each client's pings into fixed time buckets of ``GAP_SECONDS``.

    Pings in the same bucket always belong to the same burst. Each client produces at most 48
    partial bursts per day, regardless of ping volume.
    """
    time_bucket = utc_floor("submission_timestamp", GAP_SECONDS).alias("period")
    return (
        filter_identified_clients(pings_df)
        .groupBy("client_info.client_id", time_bucket)
        .agg(
            F.min("submission_timestamp").alias("burst_start"),
            F.max("submission_timestamp").alias("burst_end"),
            F.count("*").alias("pings"),
            F.count_if(failed_mask() != 0).alias("failed_pings"),
        )
        .drop("period")
    )


def merge_bursts(bursts_df: DataFrame) -> DataFrame:
    """Merge each client's partial or full bursts that overlap or are within ``GAP_SECONDS``."""
    client_window = Window.partitionBy("client_id").orderBy("burst_start")
    prev_max_end = F.max("burst_end").over(
        client_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bursts_df.withColumn(
            "after_gap", F.col("burst_start") > add_seconds(prev_max_end, GAP_SECONDS)
        )
        .withColumn("burst", F.count_if("after_gap").over(client_window))
        .groupBy("client_id", "burst")
        .agg(
            F.min("burst_start").alias("burst_start"),
            F.max("burst_end").alias("burst_end"),
            F.sum("pings").alias("pings"),
            F.sum("failed_pings").alias("failed_pings"),
        )
        .drop("burst")
    )


class RetryBursts(StreamJob):
    """Groups each client's pings into bursts, with at most 30 minutes between consecutive pings.

    Bursts are partitioned by end date. A batch recomputes only bursts within the gap of a new ping
    from the same client, and rewrites only partitions that gain or lose a burst. The new partition
    contents are staged before the overwrite, so a replayed batch reuses the staged data instead of
    double-counting its pings.
    """

    fields = ("submission_timestamp", "client_info.client_id", "metrics.boolean")

    def __init__(self, source: PingSource, folder: str):
        super().__init__(source, folder)
        self.table = DatedTable(self.spark, f"{folder}/bursts", _SCHEMA)
        self.staged = SnapshotTable(self.spark, f"{folder}/staged", _SCHEMA)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.staged.versions.notes().get("batch") != batch_id:
            self._stage(batch_df, batch_id)
        changed_dates = [
            date.fromisoformat(day) for day in self.staged.versions.notes()["changed"]
        ]
        self.table.replace_dates(self.staged.read(), changed_dates)

    def read(self) -> DataFrame:
        return self.table.read().drop("date")

    def _stage(self, batch_df: DataFrame, batch_id: int) -> None:
        with working_tables(batch_df.sparkSession) as materialize:
            partial_df = materialize(build_partial_bursts(batch_df))
            affected_df = materialize(self._bursts_near(partial_df))
            merged_df = merge_bursts(affected_df.drop("date").unionByName(partial_df))
            merged_df = materialize(merged_df.select(date_of("burst_end"), "*"))
            changed_dates = collect_distinct_dates(affected_df.unionByName(merged_df))
            stale_df = broadcast_if_small(affected_df, _estimate_row_bytes())
            unchanged_df = self.table.read(changed_dates).join(
                stale_df, ["client_id", "burst_start"], "left_anti"
            )
            metadata = {
                "batch": batch_id,
                "changed": [str(day) for day in changed_dates],
            }
            self.staged.replace(unchanged_df.unionByName(merged_df), **metadata)

    def _bursts_near(self, partial_df: DataFrame) -> DataFrame:
        """Return stored bursts within the gap of a new partial burst from the same client."""
        (min_date,) = partial_df.select(
            utc_date(add_seconds(F.min("burst_start"), -GAP_SECONDS))
        ).first()
        existing_df = self.table.read(
            day for day in self.table.dates() if min_date and day >= min_date
        )
        join_condition = (
            (F.col("old.client_id") == F.col("new.client_id"))
            & (F.col("old.burst_start") <= add_seconds("new.burst_end", GAP_SECONDS))
            & (F.col("new.burst_start") <= add_seconds("old.burst_end", GAP_SECONDS))
        )
        new_df = broadcast_if_small(partial_df, _estimate_row_bytes()).alias("new")
        return existing_df.alias("old").join(new_df, join_condition, "left_semi")


def _estimate_row_bytes() -> Column:
    return 64 + F.octet_length("client_id")
