"""Unpivot report measures into a common long format for deployment-wide validation."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pingtally.functions.time import DAY_SECONDS
from pingtally.plans.catalog import REPORTS


def unpivot_measures(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot the reports to one row per input row and measure. Missing key columns are null.

    A report's measures are its bigint columns other than ``bucket``. ``period`` is the row's minute
    or hour, falling back to the start of its date.
    """
    return reduce(
        DataFrame.unionByName, (_unpivot_report(*item) for item in reports.items())
    )


def compute_view_totals(spark: SparkSession) -> DataFrame:
    """Count rows and sum each measure in all published views, per result set, date and side."""
    return (
        unpivot_measures({name: spark.table(name) for name in REPORTS})
        .groupBy("report", "component", "date", "measure", "side")
        .agg(F.count("*").alias("row_count"), F.sum("value").alias("total"))
    )


def _unpivot_report(report_name: str, df: DataFrame) -> DataFrame:
    def resolve_column(
        *candidates: str, default: Column = F.lit(None).cast("string")
    ) -> Column:
        return next((F.col(name) for name in candidates if name in df.columns), default)

    midnight = F.timestamp_seconds(F.unix_date("date").cast("long") * DAY_SECONDS)
    measures = (
        F.struct(F.lit(column).alias("measure"), F.col(column).alias("value"))
        for column, data_type in df.dtypes
        if data_type == "bigint" and column != "bucket"
    )
    return df.select(
        F.lit(report_name).alias("report"),
        "date",
        resolve_column("minute", "hour", default=midnight).alias("period"),
        *(
            resolve_column(key).alias(key)
            for key in ("side", "component", "app_build", "version")
        ),
        resolve_column("failure_reason", "success_reason").alias("reason"),
        resolve_column("bucket", default=F.lit(None).cast("long")).alias("bucket"),
        F.inline(F.array(*measures)),
    )
