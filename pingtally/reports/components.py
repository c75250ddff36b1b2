"""Reports per minute, component and version. Each covers all its components in one job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingtally.functions import metrics
from pingtally.functions.time import date_of, submission_minute
from pingtally.operators.components import (
    unpivot_component_attempts,
    per_component,
    stated,
    unpivot_components,
)
from pingtally.operators.reasons import with_label
from pingtally.reports.grain import Grain
from pingtally.sources.schemas import COMPONENTS

CELL_KEY = ("minute", "component", "version")


def component_reasons(
    pings: DataFrame,
    reasons: DataFrame,
    kind: str,
    components: Sequence[str] = COMPONENTS,
) -> DataFrame:
    """Count and label the reason codes of the given ``kind`` ('failure' or 'success')."""
    reason_col = f"{kind}_reason"
    counts = (
        unpivot_components(pings, submission_minute(), components=components)
        .filter(F.col(reason_col).isNotNull())
        .groupBy(*CELL_KEY, reason_col)
        .count()
    )
    return with_label(counts, reasons, reason_col, kind).select(date_of("minute"), "*")


def component_attempts(
    pings: DataFrame, grain: Grain = Grain.RANGE, components: Sequence[str] = COMPONENTS
) -> DataFrame:
    """Count attempts, retries, failures and successes for each component.

    Every attempt after a client's first is a retry. Subtracting first attempts from the total
    needs only aggregations, whereas ranking would sort each client's attempts in a single task.
    """
    first_attempts = get_first_component_attempts(pings, grain, components)
    return with_retries(
        _build_attempt_rows(pings, components), first_attempts, components
    )


def count_attempts_by_cell(pings: DataFrame) -> DataFrame:
    """Count ``attempts`` and ``failures`` per minute, component and version."""
    sums = (F.sum(column).alias(column) for column in ("attempts", "failures"))
    return _build_attempt_rows(pings, COMPONENTS).groupBy(*CELL_KEY).agg(*sums)


def get_first_component_attempts(
    pings: DataFrame, grain: Grain, components: Sequence[str] = COMPONENTS
) -> DataFrame:
    """Return one row per client, with a column per component for its first attempted version.

    The columns are structs that sort in ping order, so partial results can be merged with ``min``.
    """
    versions = pings.withColumns(
        {name: metrics.attempted_version(name) for name in components}
    )
    return versions.groupBy(*grain.client_key()).agg(
        *(F.min(stated(name)).alias(name) for name in components)
    )


def with_retries(
    attempt_counts: DataFrame,
    first_attempts: DataFrame,
    components: Sequence[str] = COMPONENTS,
) -> DataFrame:
    """Build the attempts report, including retries, from attempt counts and first attempts.

    ``attempt_counts`` may be a union of any number of ``count_attempts_by_cell`` results.
    ``first_attempts`` is the output of ``get_first_component_attempts``.
    """
    first_attempt_cells = (
        per_component(first_attempts, components=components, first=F.col)
        .filter(F.isnotnull("first"))
        .select("component", "first.*", F.lit(1).alias("firsts"))
        .select(
            submission_minute(), "component", F.col("value").alias("version"), "firsts"
        )
    )
    attempts = F.sum("attempts")
    failures = F.sum("failures")
    return (
        attempt_counts.unionByName(first_attempt_cells, allowMissingColumns=True)
        .groupBy(*CELL_KEY)
        .agg(
            attempts.alias("attempts"),
            (attempts - F.count("firsts")).alias("retries"),
            failures.alias("failures"),
            (attempts - failures).alias("successes"),
        )
        .select(date_of("minute"), "*")
    )


def _build_attempt_rows(pings: DataFrame, components: Sequence[str]) -> DataFrame:
    return unpivot_component_attempts(
        pings, submission_minute(), components=components
    ).select(
        *CELL_KEY,
        F.lit(1).alias("attempts"),
        F.col("failed").cast("int").alias("failures"),
    )
