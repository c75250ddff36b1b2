"""Streaming jobs that keep the dashboard reports up to date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingtally.dates import current_date, midnight
from pingtally.functions.arithmetic import floor_to
from pingtally.functions.time import date_of, submission_minute
from pingtally.operators.activity import (
    build_client_activity,
    aggregate_client_hours,
    merge_client_hours,
)
from pingtally.operators.components import unpivot_components
from pingtally.operators.documents import PING_ORDER
from pingtally.plans import catalog
from pingtally.reports.attempts import (
    get_client_first_attempts,
    count_outcomes_by_minute,
)
from pingtally.reports.clients import count_clients_by_hour
from pingtally.reports.components import (
    CELL_KEY,
    count_attempts_by_cell,
    get_first_component_attempts,
    with_retries,
)
from pingtally.reports.durations import COMPONENT_BUCKET
from pingtally.reports.grain import Grain
from pingtally.sinks.tables import LandingTable, SnapshotTable
from pingtally.sources.pings import PING_KINDS, PingSource
from pingtally.sources.schemas import COMPONENTS
from pingtally.streaming.jobs import StreamJob, SummarizingJob


class LiveAttempts(StreamJob):
    """Counts today's attempts by minute, rolling over at midnight UTC unless ``today`` is set.

    Each micro-batch is aggregated to a first-attempt minute and a failure bitmask per client. Every
    trigger overwrites the table from today's aggregates, so no stale counts remain when a
    late-arriving ping changes a client's minute or outcome.
    """

    fields = ("submission_timestamp", "client_info.client_id", "metrics.boolean")

    def __init__(self, source: PingSource, folder: str, today: date | None = None):
        super().__init__(source, folder)
        self.today = today
        attempts_schema = "date date, client_id string, minute timestamp, failed int"
        self.tries = LandingTable(self.spark, f"{folder}/tries", attempts_schema)
        self.table = SnapshotTable(
            self.spark, f"{folder}/live", catalog.ATTEMPTS_BY_MINUTE.schema
        )

    def stream(self) -> DataFrame:
        day_start = midnight(self.today or current_date())
        return super().stream().filter(F.col("submission_timestamp") >= day_start)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.tries.write_batch(get_client_first_attempts(batch, Grain.DAY), batch_id)
        clients_df = (
            self.tries.read([self.today or current_date()])
            .groupBy("client_id")
            .agg(F.min("minute").alias("minute"), F.bit_or("failed").alias("failed"))
        )
        self.table.replace(count_outcomes_by_minute(clients_df))

    def read(self) -> DataFrame:
        return self.table.read()


class MinuteCounts(SummarizingJob):
    """Counts failure and success reasons and duration buckets per minute, component and version."""

    schema = (
        "date date, minute timestamp, component string, version string, "
        "measure string, value string, count bigint"
    )
    fields = ("submission_timestamp", "metrics")
    _MEASURES = ("failure_reason", "success_reason", "duration_bucket")

    def summarize(self, batch: DataFrame) -> dict[str, DataFrame]:
        counts = (
            unpivot_components(batch, submission_minute())
            .withColumn("duration_bucket", floor_to("duration", COMPONENT_BUCKET))
            .unpivot(list(CELL_KEY), list(self._MEASURES), "measure", "code")
            .filter(F.col("code").isNotNull())
            .groupBy(*CELL_KEY, "measure", "code")
            .count()
        )
        return {"counts": counts.select(date_of("minute"), "*")}

    def merge(self, counts: DataFrame) -> DataFrame:
        reason_labels = self.source.reasons.withColumn(
            "measure", F.concat("kind", F.lit("_reason"))
        )
        return (
            counts.groupBy("date", *CELL_KEY, "measure", "code")
            .agg(F.sum("count").alias("count"))
            .join(reason_labels, ["measure", "code"], "left")
            .withColumn(
                "value", F.coalesce(F.col("label"), F.col("code").cast("string"))
            )
        )

    def read(self) -> DataFrame:
        return super().read().drop("date")


class HourlyClients(SummarizingJob):
    """Computes exact distinct client counts per hour and app from all three live tables."""

    schema = catalog.HOURLY_CLIENT_TOTALS.schema

    def stream(self) -> DataFrame:
        migration, baseline, core = (
            self.source.stream(f"{kind}_live") for kind in PING_KINDS
        )
        return build_client_activity(
            migration, baseline, self.source.of_legacy_app(core)
        )

    def summarize(self, batch: DataFrame) -> dict[str, DataFrame]:
        return {"hours": aggregate_client_hours(batch).select(date_of("hour"), "*")}

    def merge(self, hours: DataFrame) -> DataFrame:
        return count_clients_by_hour(merge_client_hours(hours))


class ComponentAttempts(SummarizingJob):
    """Counts attempts and retries per minute, component and version, independently for each day.

    Each micro-batch stores candidate first attempts for its clients. If a late-arriving ping has an
    earlier attempt, the merge selects it and reclassifies the previous first attempt as a retry.
    """

    schema = catalog.COMPONENT_ATTEMPTS.schema
    fields = (*PING_ORDER, "client_info.client_id", "metrics")

    def summarize(self, batch: DataFrame) -> dict[str, DataFrame]:
        return {
            "counts": count_attempts_by_cell(batch).select(date_of("minute"), "*"),
            "firsts": get_first_component_attempts(batch, Grain.DAY),
        }

    def merge(self, counts: DataFrame, firsts: DataFrame) -> DataFrame:
        earliest_attempts = (
            F.min(component).alias(component) for component in COMPONENTS
        )
        return with_retries(
            counts, firsts.groupBy("date", "client_id").agg(*earliest_attempts)
        )
