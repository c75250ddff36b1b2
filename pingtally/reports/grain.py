"""The time grain at which a report deduplicates clients."""

from __future__ import annotations

from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F

from pingtally.functions.time import submission_date


class Grain(Enum):
    """The period in which a client is counted once. Range and per-day results can differ.

    ``RANGE`` counts a client once in the whole run. ``DAY`` counts it once per date, which is
    equivalent to running each date separately, so backfills match the daily loads.
    """

    RANGE = "range"
    DAY = "day"

    def client_key(self) -> list[Column]:
        """Return the per-client grouping key for migration pings. Null ids count as one client."""
        client_id = F.col("client_info.client_id").alias("client_id")
        return [submission_date(), client_id] if self is Grain.DAY else [client_id]
