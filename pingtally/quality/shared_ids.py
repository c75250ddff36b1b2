"""Detect client ids shared by multiple devices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingtally.operators.clients import filter_identified_clients


def find_reused_sequence_numbers(pings: DataFrame, min_reused: int = 2) -> DataFrame:
    """Find clients that reused at least ``min_reused`` sequence numbers across distinct documents.

    Each device numbers its pings sequentially, so reuse reveals cloned device images long before
    they stand out by volume. A re-sent document keeps its id and does not count as reuse.
    """
    document_count = F.col("documents")
    return (
        filter_identified_clients(pings)
        .filter(F.col("ping_info.seq") >= 0)
        .groupBy("client_info.client_id", "ping_info.seq")
        .agg(F.count_distinct("document_id").alias("documents"))
        .groupBy("client_id")
        .agg(
            F.count("*").alias("numbers"),
            F.count_if(document_count > 1).alias("reused_numbers"),
            F.sum(document_count).alias("documents"),
            F.max(document_count).alias("most_per_number"),
        )
        .filter(F.col("reused_numbers") >= min_reused)
    )
