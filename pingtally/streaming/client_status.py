"""Track which components are currently failing for each client."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingtally.functions.component_sets import mask_where, names
from pingtally.functions.metrics import failed_mask, flag
from pingtally.operators.clients import filter_identified_clients
from pingtally.operators.components import stated
from pingtally.sinks.upserts import UpsertTable
from pingtally.sources.pings import PingSource
from pingtally.sources.schemas import COMPONENTS
from pingtally.streaming.jobs import StreamJob

_SCHEMA = "client_id string, last_seen timestamp, failing array<string>, recovered array<string>"


class ClientStatus(StreamJob):
    """Tracks each client's failing and recovered components.

    A component is failing if its latest failure flag is true, and recovered if it failed earlier
    but no longer does. Streaming state stores each latest flag with the ping that set it, so an
    older, late-arriving ping cannot overwrite it. Each trigger upserts only the clients in its batch.
    """

    output_mode = "update"

    def __init__(self, source: PingSource, folder: str):
        super().__init__(source, folder)
        self.table = UpsertTable(
            self.spark, f"{folder}/clients", _SCHEMA, key="client_id"
        )

    def stream(self) -> DataFrame:
        flags_df = filter_identified_clients(super().stream()).withColumns(
            {c: flag(c) for c in COMPONENTS}
        )
        return flags_df.groupBy("client_info.client_id").agg(
            F.max("submission_timestamp").alias("last_seen"),
            F.bit_or(failed_mask()).alias("ever_failed"),
            *(F.max(stated(name)).alias(name) for name in COMPONENTS),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        updates_df = (
            batch_df.withColumn(
                "failing", mask_where(lambda name: F.col(f"{name}.value"))
            )
            .withColumn("recovered", F.col("ever_failed").bitwiseXOR(F.col("failing")))
            .withColumns({mask: names(mask) for mask in ("failing", "recovered")})
        )
        self.table.upsert(updates_df, batch_id)

    def read(self) -> DataFrame:
        return self.table.read()
