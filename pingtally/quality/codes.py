"""Detect reason codes that the app sends but that are missing from the label lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingtally.operators.components import unpivot_components
from pingtally.operators.documents import PING_ORDER, ping_order


def find_unknown_codes(pings: DataFrame, reasons: DataFrame) -> DataFrame:
    """Return unlabelled codes per component, with ping and client counts and first/last occurrence.

    Known codes are filtered out before any shuffle.
    """
    ping_columns = (*PING_ORDER, "client_id", "app_build")
    code_occurrences = (
        unpivot_components(
            pings, *PING_ORDER, "client_info.client_id", "client_info.app_build"
        )
        .withColumnsRenamed({"failure_reason": "failure", "success_reason": "success"})
        .unpivot([*ping_columns, "component"], ["failure", "success"], "kind", "code")
        .filter(F.col("code").isNotNull())
    )
    return (
        code_occurrences.join(reasons, ["kind", "code"], "left_anti")
        .groupBy("kind", "component", "code")
        .agg(
            F.count("*").alias("pings"),
            F.count_distinct("client_id").alias("clients"),
            F.min("submission_timestamp").alias("first_seen"),
            F.max("submission_timestamp").alias("last_seen"),
            F.min_by("app_build", ping_order()).alias("first_build"),
        )
    )
