"""Spark session setup for command-line jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings do not affect results. They keep the output portable, limit resource usage in
# long-running jobs, and speed up query planning for short jobs.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Return the active session, or create one from ``SETTINGS`` and ``overrides``."""
    builder = SparkSession.builder.appName("pingtally").config(
        map={**SETTINGS, **(overrides or {})}
    )
    return SparkSession.getActiveSession() or builder.getOrCreate()
