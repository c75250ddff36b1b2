"""Monitor each component's failure rate over a one-hour sliding window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingtally.functions.time import MINUTE_SECONDS, utc_floor
from pingtally.operators.components import count_attempts_wide, unpivot_attempt_counts
from pingtally.sinks.tables import SnapshotTable
from pingtally.sources.pings import PingSource
from pingtally.streaming.jobs import StreamJob

WINDOW_MINUTES, SLIDE_MINUTES = 60, 15

# A window raises an alert when both its attempt count and failure rate reach these thresholds.
ALERT_ATTEMPTS, ALERT_FAILURE_RATE = 20, 0.25

_SCHEMA = "window_start timestamp, component string, attempts bigint, failures bigint, alert boolean"


class FailureAlerts(StreamJob):
    """Counts attempts and failures per window and component. Alerting rows also go to ``alerts``.

    Streaming state is one row of counters per 15-minute bucket regardless of volume, and windows
    are aggregated from those buckets. Late-arriving successes can lower the rate and clear an alert.
    """

    output_mode = "complete"

    def __init__(self, source: PingSource, folder: str):
        super().__init__(source, folder)
        self.windows = SnapshotTable(self.spark, f"{folder}/windows", _SCHEMA)
        self.alerts = SnapshotTable(self.spark, f"{folder}/alerts", _SCHEMA)

    def stream(self) -> DataFrame:
        time_bucket = utc_floor("submission_timestamp", SLIDE_MINUTES * MINUTE_SECONDS)
        return count_attempts_wide(super().stream(), time_bucket.alias("quarter"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        window = F.window(
            "quarter", f"{WINDOW_MINUTES} minutes", f"{SLIDE_MINUTES} minutes"
        )
        attempts = F.sum("attempts")
        failures = F.sum("failures")
        is_alert = (attempts >= ALERT_ATTEMPTS) & (
            failures >= attempts * ALERT_FAILURE_RATE
        )
        self.windows.replace(
            unpivot_attempt_counts(batch_df)
            .withColumn("window_start", window["start"])
            # Stateful streams don't coalesce small partitions and would write a file for each.
            .repartition("component")
            .groupBy("window_start", "component")
            .agg(
                attempts.alias("attempts"),
                failures.alias("failures"),
                is_alert.alias("alert"),
            )
        )
        self.alerts.replace(self.windows.read().filter("alert"))

    def read(self) -> DataFrame:
        return self.windows.read()
