"""Migration duration histograms. Each bucket is labelled by its lower bound, in milliseconds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingtally.functions.arithmetic import checked_bigint, floor_to
from pingtally.functions.metrics import total_duration
from pingtally.functions.time import date_of, submission_minute
from pingtally.operators.components import unpivot_components
from pingtally.reports.components import CELL_KEY
from pingtally.reports.grain import Grain
from pingtally.sources.schemas import COMPONENTS

# Bucket widths of the two histograms.
COMPONENT_BUCKET = 5
TOTAL_BUCKET = 50


def component_duration_histogram(
    pings: DataFrame,
    components: Sequence[str] = COMPONENTS,
    bucket_width: int = COMPONENT_BUCKET,
) -> DataFrame:
    """Count pings per minute, component, version and duration bucket, including negative ones."""
    return (
        unpivot_components(pings, submission_minute(), components=components)
        .filter(F.col("duration").isNotNull())
        .groupBy(*CELL_KEY, floor_to("duration", bucket_width).alias("bucket"))
        .count()
        .select(date_of("minute"), "*")
    )


def total_duration_histogram(
    pings: DataFrame, grain: Grain = Grain.RANGE, bucket_width: int = TOTAL_BUCKET
) -> DataFrame:
    """Count clients by first ping date and bucketed total duration across all their runs.

    Clients whose total is not positive are excluded.
    """
    return (
        pings.groupBy(*grain.client_key())
        .agg(
            F.min("submission_timestamp").alias("first"),
            F.sum(total_duration()).alias("total"),
        )
        .filter(F.col("total") > 0)
        .groupBy(
            date_of("first"),
            floor_to(checked_bigint("total"), bucket_width).alias("bucket"),
        )
        .count()
    )
