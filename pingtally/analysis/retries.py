"""Retry and recovery analysis for migration components.

A re-sent document is not a retry, so documents are deduplicated first. Window functions run on one
row per ping, before exploding by component, so the shuffle handles an eleventh of the rows that it
would with one row per attempt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pingtally.functions.arithmetic import ratio
from pingtally.functions.component_sets import POSITIONS, has
from pingtally.functions.metrics import attempted_mask, codes_of_failures, failed_mask
from pingtally.functions.time import DAY_SECONDS, HOUR_SECONDS, add_seconds
from pingtally.operators.components import explode_component_mask
from pingtally.operators.documents import deduplicate_client_documents, ping_order
from pingtally.operators.reasons import with_label
from pingtally.operators.sequences import WindowAggregate, after, before
from pingtally.sources.schemas import COMPONENTS

# Time-to-recovery thresholds for failure episodes, in seconds, keyed by output column.
RECOVERY_WINDOWS = {
    "over_within_1h": HOUR_SECONDS,
    "over_within_1d": DAY_SECONDS,
    "over_within_7d": 7 * DAY_SECONDS,
}


def recovery_by_attempt(pings: DataFrame, max_attempt_number: int = 10) -> DataFrame:
    """Count attempts, failures, recoveries and relapses per component and attempt number.

    Attempts beyond ``max_attempt_number`` are grouped into that last bucket.
    """
    window_aggs = {}
    for name in COMPONENTS:
        window_aggs[f"tries_{name}"] = before(has("attempted", name).cast("int"), F.sum)
        window_aggs[f"was_failing_{name}"] = _previous_attempt_failed(name)
    attempts = explode_component_mask(
        _get_runs_with_masks(pings, **window_aggs), "attempted", "tries", "was_failing"
    )

    attempt_number = F.least(F.zeroifnull("tries") + 1, F.lit(max_attempt_number)).cast(
        "int"
    )
    failed = F.getbit("failed", "position") == 1
    was_failing = F.col("was_failing")
    return attempts.groupBy("component", attempt_number.alias("attempt_number")).agg(
        F.count("*").alias("attempts"),
        F.count_if(failed).alias("failures"),
        F.count_if(was_failing).alias("after_failure"),
        F.count_if(was_failing & ~failed).alias("recoveries"),
        F.count_if(~was_failing & failed).alias("relapses"),
    )


def recovery_by_build(pings: DataFrame) -> DataFrame:
    """Compute retry counts and recovery rates after a failure, per component and build.

    A retry is ``upgraded`` if the preceding failure was on a different build.
    """

    def previous_attempt(name: str) -> WindowAggregate:
        result = F.struct(has("failed", name).alias("failed"), "app_build")
        return before(F.when(has("attempted", name), result))

    window_aggs = {f"previous_{name}": previous_attempt(name) for name in COMPONENTS}
    runs = _get_runs_with_masks(pings, "client_info.app_build", **window_aggs)
    upgraded = ~F.col("app_build").eqNullSafe(F.col("previous.app_build"))
    passed = F.getbit("failed", "position") == 0
    return (
        explode_component_mask(runs, "attempted", "previous")
        .filter("previous.failed")
        .groupBy("component", "app_build", upgraded.alias("upgraded"))
        .agg(F.count("*").alias("retries"), F.count_if(passed).alias("recoveries"))
        .withColumn("recovery_rate", ratio("recoveries", "retries"))
    )


def failure_transitions(pings: DataFrame) -> DataFrame:
    """Count failed attempts by component, code and next result: 'failed', 'passed' or 'none'."""

    def attempt_result(name: str) -> Column:
        failed = has("failed", name)
        code = F.get("codes", POSITIONS[name])
        return F.when(
            has("attempted", name), F.struct(failed.alias("failed"), code.alias("code"))
        )

    window_aggs = {f"next_{name}": after(attempt_result(name)) for name in COMPONENTS}
    runs = _get_runs_with_masks(
        pings, codes_of_failures().alias("codes"), **window_aggs
    )
    next_failed = F.col("next.failed")
    next_result = (
        F.when(next_failed, "failed").when(~next_failed, "passed").otherwise("none")
    )
    return (
        explode_component_mask(runs, "failed", "next")
        .groupBy(
            "component",
            F.get("codes", "position").alias("failure_code"),
            next_result.alias("next_result"),
            F.col("next.code").alias("next_code"),
        )
        .agg(F.count("*").alias("transitions"))
    )


def find_failure_streaks(
    pings: DataFrame, reasons: DataFrame, min_length: int = 3
) -> DataFrame:
    """Find clients whose latest ``min_length`` or more attempts at a component all failed."""
    passed = F.col("attempted").bitwiseXOR(F.col("failed"))
    unresolved = F.col("failed").bitwiseAND(F.bitwise_not(F.zeroifnull("passed_later")))
    runs = _get_runs_with_masks(
        pings, codes_of_failures().alias("codes"), passed_later=after(passed, F.bit_or)
    )
    streaks = (
        explode_component_mask(runs.withColumn("unresolved", unresolved), "unresolved")
        .withColumn("code", F.get("codes", "position"))
        .groupBy("client_id", "component")
        .agg(
            F.count("*").alias("streak"),
            F.min("submission_timestamp").alias("failing_since"),
            F.max("submission_timestamp").alias("last_attempt"),
            F.max_by("code", ping_order()).alias("last_reason"),
        )
        .filter(F.col("streak") >= min_length)
    )
    return with_label(streaks, reasons, "last_reason", "failure")


def summarize_failure_episodes(pings: DataFrame) -> DataFrame:
    """Count each component's failure episodes by time to recovery, including unresolved ones.

    An episode starts at the first of one or more consecutive failures and ends at the next success.
    """
    window_aggs = {}
    for name in COMPONENTS:
        passed = has("attempted", name) & ~has("failed", name)
        window_aggs[f"was_failing_{name}"] = _previous_attempt_failed(name)
        window_aggs[f"passed_at_{name}"] = after(
            F.when(passed, F.col("submission_timestamp")), F.min
        )
    recovery_counts = (
        F.count_if(
            F.col("passed_at") <= add_seconds("submission_timestamp", seconds)
        ).alias(name)
        for name, seconds in RECOVERY_WINDOWS.items()
    )
    unresolved_count = F.count_if(F.isnull("passed_at")).alias("still_open")
    return (
        explode_component_mask(
            _get_runs_with_masks(pings, **window_aggs),
            "failed",
            "was_failing",
            "passed_at",
        )
        .filter(~F.col("was_failing").eqNullSafe(True))
        .groupBy("component")
        .agg(F.count("*").alias("spells"), *recovery_counts, unresolved_count)
    )


def _previous_attempt_failed(component: str) -> WindowAggregate:
    """Return whether the client's previous attempt at the component failed, or null if none."""
    return before(F.when(has("attempted", component), has("failed", component)))


def _get_runs_with_masks(
    pings: DataFrame, *columns: Column | str, **window_aggs: WindowAggregate
) -> DataFrame:
    """Deduplicate client documents and add the ``attempted`` and ``failed`` bitmasks."""
    masks = (attempted_mask().alias("attempted"), failed_mask().alias("failed"))
    return deduplicate_client_documents(pings, *masks, *columns, **window_aggs)
