"""Aggregate migration pings per client."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pingtally.functions.metrics import failed_mask
from pingtally.operators.documents import ping_order


def filter_identified_clients(pings: DataFrame) -> DataFrame:
    """Return the migration or baseline pings with a non-null client ID."""
    return pings.filter(F.col("client_info.client_id").isNotNull())


def aggregate_client_outcomes(
    pings: DataFrame, *first_ping_cols: Column | str
) -> DataFrame:
    """Return one row per ``client_id`` with its all-time ``failed`` mask and first-ping values."""
    grouped = pings.groupBy("client_info.client_id")
    failure_mask = F.bit_or(failed_mask()).alias("failed")
    if not first_ping_cols:
        return grouped.agg(failure_mask)
    first_ping = F.min_by(F.struct(*first_ping_cols), ping_order()).alias("first")
    return grouped.agg(failure_mask, first_ping).select(
        "client_id", "failed", "first.*"
    )


def get_clients_with_failures(pings: DataFrame) -> DataFrame:
    """Return the ``aggregate_client_outcomes`` rows for identified clients with any failure."""
    return aggregate_client_outcomes(filter_identified_clients(pings)).filter(
        F.col("failed") != 0
    )


def count_clients_by_failure_mask(clients: DataFrame) -> DataFrame:
    """Count ``clients`` per distinct ``failed`` bitmask, giving at most 2^11 rows at any scale."""
    return clients.groupBy("failed").agg(F.count("*").alias("clients"))
