"""Deterministic sampling by client id, for testing client-level reports at low cost."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pingtally.concurrency import run_concurrently
from pingtally.sinks.tables import write_new_table
from pingtally.sources.pings import PING_KINDS, PingSource

_CLIENT_ID_COLUMNS = {
    "migration": "client_info.client_id",
    "baseline": "client_info.client_id",
    "core": "client_id",
}


def is_sampled(client_id: Column, fraction: float, seed: int = 0) -> Column:
    """Check sample membership by id hash. For a given seed, larger samples contain smaller ones."""
    normalized_hash = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), client_id), 11) / 2**53
    )
    return client_id.isNotNull() & (normalized_hash < fraction)


def write_sample(
    source: PingSource, output: str, fraction: float, seed: int = 0
) -> PingSource:
    """Write all stable pings of the sampled clients as a new input folder, without a shuffle."""

    def write_pings(kind: str) -> None:
        pings = source.pings(kind).filter(
            is_sampled(F.col(_CLIENT_ID_COLUMNS[kind]), fraction, seed)
        )
        write_new_table(pings, f"{output}/{kind}_stable.parquet")

    run_concurrently(source.spark, *(partial(write_pings, kind) for kind in PING_KINDS))
    return PingSource(source.spark, output, source.legacy_app)


def count_pings_per_client(source: PingSource) -> DataFrame:
    """Count each client's stable pings by kind."""
    pings = (
        source.pings(k).select(_CLIENT_ID_COLUMNS[k], F.lit(k).alias("kind"))
        for k in PING_KINDS
    )
    counts = (
        F.count_if(F.col("kind") == kind).alias(f"{kind}_pings") for kind in PING_KINDS
    )
    return reduce(DataFrame.unionByName, pings).groupBy("client_id").agg(*counts)
