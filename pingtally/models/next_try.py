"""Predict whether a failed component will pass on the client's next retry."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pingtally.dates import midnight
from pingtally.functions.component_sets import has, mask_where
from pingtally.functions.metrics import codes_of_failures, failed_mask, flag
from pingtally.models import regression
from pingtally.operators.components import explode_component_mask
from pingtally.operators.documents import PING_ORDER, deduplicate_client_documents
from pingtally.operators.sequences import after
from pingtally.sinks.scratch import checkpointed
from pingtally.sources.schemas import COMPONENTS

# All features are available when the failed ping arrives: the component, its failure reason, the
# number of failed components in the ping, and the client's prior run count (in log2 buckets).
FEATURES = ("component", "reason", "failed_together", "earlier_runs")


def recovery_chances(pings: DataFrame, cutoff: date, model_path: str) -> DataFrame:
    """Return ``recovered`` and its predicted ``chance`` for retried failures from the cutoff on.

    The model is trained only on failures whose retry was submitted before the cutoff.
    """
    failures = checkpointed(retried_failures(pings))
    train_df = failures.filter(F.col("retried_at") < midnight(cutoff))
    regression.fit_logistic_regression(train_df, FEATURES, "recovered", model_path)
    test_df = failures.filter(F.col("submission_timestamp") >= midnight(cutoff))
    predictions = regression.with_predicted_probability(test_df, model_path, "chance")
    return predictions.select("document_id", "component", "recovered", "chance")


def retried_failures(pings: DataFrame) -> DataFrame:
    """Return each component failure that the same client retried, with the model's features."""

    def build_retry_outcome(name: str) -> Column:
        passed = (~has("failed", name)).alias("recovered")
        retry = F.struct(passed, F.col("submission_timestamp").alias("retried_at"))
        return F.when(has("flagged", name), retry)

    runs = deduplicate_client_documents(
        pings,
        "ping_info.seq",
        mask_where(lambda name: flag(name).isNotNull()).alias("flagged"),
        failed_mask().alias("failed"),
        codes_of_failures().alias("codes"),
        **{f"retry_{name}": after(build_retry_outcome(name)) for name in COMPONENTS},
    )
    return (
        explode_component_mask(runs, "failed", "retry")
        .filter(F.isnotnull("retry"))
        .select(
            *PING_ORDER,
            "retry.*",
            "component",
            F.concat_ws(" ", "component", F.get("codes", "position")).alias("reason"),
            F.bit_count("failed").cast("string").alias("failed_together"),
            F.floor(F.log2(F.col("seq") + 1.0)).cast("string").alias("earlier_runs"),
        )
    )
