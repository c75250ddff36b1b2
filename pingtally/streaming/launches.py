"""Track whether the new app is launched after a migration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingtally.functions.metrics import failed_mask
from pingtally.functions.time import HOUR_SECONDS, date_of, add_seconds, utc_floor
from pingtally.operators.joins import broadcast_if_small
from pingtally.operators.sequences import Sequences, after
from pingtally.sinks.scratch import working_tables
from pingtally.sinks.tables import LandingTable
from pingtally.sources.pings import PingSource
from pingtally.streaming.jobs import StreamJob

LAUNCH_WITHIN_SECONDS = HOUR_SECONDS

_PING_SCHEMA = "document_id string, submission_timestamp timestamp, client_id string, any_failed boolean"


class FirstLaunches(StreamJob):
    """Matches each migration ping to the client's next launch of the new app, if within an hour.

    A stream-stream join on client and time would pair every migration from a cloned device with
    every one of its launches in that hour. Instead, both kinds of ping are bucketed by client and
    hour, and each migration looks ahead to the nearest launch. A trigger recomputes only the
    buckets in its batch and appends the result. Recomputing can only find an earlier launch, so
    existing rows never need to be rewritten.
    """

    def __init__(self, source: PingSource, folder: str):
        super().__init__(source, folder)
        self.events = LandingTable(
            self.spark,
            f"{folder}/events",
            f"date date, hour timestamp, {_PING_SCHEMA}, is_launch boolean",
        )
        self.matches = LandingTable(
            self.spark,
            f"{folder}/matches",
            f"date date, {_PING_SCHEMA}, launched_at timestamp",
        )

    def stream(self) -> DataFrame:
        common_cols = ("client_info.client_id", "submission_timestamp")
        migrations_df = self.source.stream("migration_live").select(
            *common_cols,
            F.lit(False).alias("is_launch"),
            "document_id",
            (failed_mask() != 0).alias("any_failed"),
        )
        launches_df = self.source.stream("baseline_live").select(
            *common_cols, F.lit(True).alias("is_launch")
        )
        events_df = migrations_df.unionByName(launches_df, allowMissingColumns=True)
        return events_df.filter(F.col("client_id").isNotNull())

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # A launch can match a migration from the previous hour, so write it to both buckets.
        hour = utc_floor("submission_timestamp", LAUNCH_WITHIN_SECONDS)
        prev_hour = F.when(
            F.col("is_launch"), add_seconds(hour, -LAUNCH_WITHIN_SECONDS)
        )
        bucketed_df = batch_df.withColumn(
            "hour", F.explode(F.array_compact(F.array(prev_hour, hour)))
        )
        dates = self.events.write_batch(
            bucketed_df.select(date_of("hour"), "*"), batch_id
        )
        events_df = self.events.read(dates)
        key_cols = ["client_id", "hour"]
        with working_tables(self.spark) as materialize:
            keys_df = materialize(
                events_df.filter(F.col("batch") == str(batch_id))
                .select(*key_cols)
                .distinct()
            )
            keys_df = broadcast_if_small(keys_df, 48 + F.octet_length("client_id"))
            affected_df = materialize(
                events_df.drop("batch").join(keys_df, key_cols, "left_semi")
            )
            self.matches.write_batch(
                _match_next_launch(affected_df, key_cols), batch_id
            )

    def read(self) -> DataFrame:
        ping_cols = ("document_id", "submission_timestamp", "client_id", "any_failed")
        return (
            self.matches.read()
            .groupBy(*ping_cols)
            .agg(F.min("launched_at").alias("launched_at"))
        )


def _match_next_launch(events_df: DataFrame, key_cols: list[str]) -> DataFrame:
    event_time = F.col("submission_timestamp")
    is_launch = F.col("is_launch")
    sequences = Sequences.sampled(
        events_df, key_cols, ["submission_timestamp", "is_launch"]
    )
    matched_df = sequences.annotate(
        sequences.merge_ties(events_df),
        next_launch=after(F.when(is_launch, event_time), F.min),
    )
    is_within_window = F.col("next_launch") <= add_seconds(
        event_time, LAUNCH_WITHIN_SECONDS
    )
    launched_at = F.when(is_within_window, F.col("next_launch"))
    return matched_df.filter(~is_launch).withColumn("launched_at", launched_at)
