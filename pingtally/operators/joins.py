"""Choose a join strategy based on the measured size of one side."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_BYTES_KEY = "spark.pingtally.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 48 << 20


def broadcast_if_small(df: DataFrame, row_bytes: Column | int = 32) -> DataFrame:
    """Add a broadcast hint to ``df`` if its size is within ``spark.pingtally.broadcastBytes``.

    A larger table gets a sort-merge join hint, so adaptive query execution can split hot keys. The
    result is the same either way. Measuring triggers a job, so pass a materialized DataFrame.
    """
    threshold_bytes = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_KEY, str(DEFAULT_BROADCAST_BYTES))
    )
    size_bytes = df.agg(F.sum(F.lit(row_bytes).cast("long"))).first()[0] or 0
    return df.hint("broadcast" if size_bytes <= threshold_bytes else "merge")
