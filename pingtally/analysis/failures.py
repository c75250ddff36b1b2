"""Component failure analyses: reasons, rates, regressions, spikes and co-occurrence."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pingtally.functions.arithmetic import parse_digits, ratio
from pingtally.functions.component_sets import BITS, ALL_COMPONENTS_MASK, has, names
from pingtally.functions.metrics import attempted_version
from pingtally.functions.time import DAY_SECONDS, submission_date, submission_hour
from pingtally.operators.clients import (
    count_clients_by_failure_mask,
    filter_identified_clients,
    get_clients_with_failures,
)
from pingtally.operators.components import (
    unpivot_component_attempts,
    count_attempts,
    per_component,
    unpivot_components,
)
from pingtally.operators.reasons import with_label
from pingtally.operators.sequences import Sequences, before
from pingtally.sinks.scratch import checkpointed
from pingtally.sources.schemas import COMPONENTS

# A build has regressed if its failure rate is this many standard errors above the previous one's.
REGRESSION_Z_THRESHOLD = 3

# Hourly spike thresholds: minimum failure count, and standard deviations above the expected count.
SPIKE_FAILURES, SPIKE_DEVIATIONS = 5, 4


def rank_failure_reasons(
    pings: DataFrame, reasons: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the top failure reasons by affected clients per date and component, with their share.

    The denominator is the number of clients with any failure code. It comes from the subtotal row,
    which has a null code and ranks first. Spark applies the rank limit before the shuffle.
    """
    group_cols = ["date", "component"]
    counts = (
        unpivot_components(
            filter_identified_clients(pings), submission_date(), "client_info.client_id"
        )
        .filter(F.col("failure_reason").isNotNull())
        .groupingSets(
            [[*group_cols, "failure_reason"], group_cols], *group_cols, "failure_reason"
        )
        .agg(F.count_distinct("client_id").alias("clients"))
    )
    rank_window = Window.partitionBy(*group_cols).orderBy(
        F.desc("clients"), "failure_reason"
    )
    ranked = (
        counts.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n + 1)
        .withColumn("share", ratio("clients", F.first("clients").over(rank_window)))
        .filter(F.col("place") > 1)
        .select(
            *group_cols,
            (F.col("place") - 1).alias("rank"),
            "failure_reason",
            "clients",
            "share",
        )
    )
    return with_label(ranked, reasons, "failure_reason", "failure")


def build_scorecard(pings: DataFrame, reasons: DataFrame) -> DataFrame:
    """Summarize clients, failure rate, top reason and mean duration per component and version."""
    group_cols = ["component", "version"]
    attempts = unpivot_component_attempts(pings)
    valid_duration = F.when(F.col("duration") >= 0, F.col("duration").cast("double"))
    reason_stats = attempts.groupBy(*group_cols, "failure_reason").agg(
        F.count("*").alias("attempts"),
        F.count_if("failed").alias("failures"),
        F.count(valid_duration).alias("timed"),
        F.sum(valid_duration).alias("time"),
    )
    reason_code = F.col("failure_reason")
    reason_sort_key = F.when(
        reason_code.isNotNull(), F.struct(-F.col("attempts"), reason_code)
    )
    scorecard = reason_stats.groupBy(*group_cols).agg(
        F.sum("attempts").alias("attempts"),
        F.sum("failures").alias("failures"),
        F.min_by(reason_code, reason_sort_key).alias("top_failure_reason"),
        ratio(F.sum("time"), F.sum("timed")).alias("mean_duration"),
    )
    scorecard = scorecard.join(_count_clients_per_version(pings), group_cols)
    return with_label(scorecard, reasons, "top_failure_reason", "failure").select(
        *group_cols,
        "attempts",
        "clients",
        "failures",
        ratio("failures", "attempts").alias("failure_rate"),
        "top_failure_reason",
        "mean_duration",
    )


def _count_clients_per_version(pings: DataFrame) -> DataFrame:
    """Count the distinct ``clients`` that attempted each component at each version.

    Components mostly share version numbers, so each client is shuffled once per version with a
    component bitmask instead of once per component.
    """
    component_bit = F.get(F.lit(list(BITS.values())), "position")
    versions = F.array(*map(attempted_version, COMPONENTS))
    counts = (
        pings.select(
            "client_info.client_id", F.posexplode(versions).alias("position", "version")
        )
        .filter(F.isnotnull("version"))
        .groupBy("client_id", "version")
        .agg(
            F.bit_or(F.when(F.isnotnull("client_id"), component_bit)).alias("attempted")
        )
        .groupBy("version")
        .agg(*(F.count_if(has("attempted", name)).alias(name) for name in COMPONENTS))
    )
    return per_component(counts, "version", clients=F.col)


def detect_build_regressions(pings: DataFrame) -> DataFrame:
    """Run a two-proportion z-test on failure rates of consecutive numeric builds per component."""
    build = parse_digits("client_info.app_build", max_digits=18)
    builds = checkpointed(
        count_attempts(pings.filter(build.isNotNull()), build.alias("build"))
    )
    # Builds are client-reported, so their cardinality per component is unbounded.
    sequences = Sequences.sampled(builds, ["component"], ["build"])
    build_stats = F.struct("build", "attempts", "failures")
    z_score = _z_score(build_stats, F.col("previous"))
    return sequences.annotate(builds, previous=before(build_stats)).select(
        "component",
        "build",
        "attempts",
        "failures",
        F.col("previous.build").alias("previous_build"),
        z_score.alias("z_score"),
        (z_score > REGRESSION_Z_THRESHOLD).eqNullSafe(True).alias("regressed"),
    )


def _z_score(new: Column, old: Column) -> Column:
    pooled_rate = (new["failures"] + old["failures"]) / (
        new["attempts"] + old["attempts"]
    )
    variance = (
        pooled_rate * (1 - pooled_rate) * (1 / new["attempts"] + 1 / old["attempts"])
    )
    rate_diff = new["failures"] / new["attempts"] - old["failures"] / old["attempts"]
    return ratio(rate_diff, F.sqrt(variance))


def detect_hourly_spikes(pings: DataFrame) -> DataFrame:
    """Flag hourly failure spikes per component, using the preceding 24 hours as the baseline."""
    # There is one row per component and hour, so the window size depends only on the time range.
    trailing_window = (
        Window.partitionBy("component")
        .orderBy(F.unix_seconds("hour"))
        .rangeBetween(-DAY_SECONDS, -1)
    )
    trailing_attempts, trailing_failures = (
        F.coalesce(F.sum(name).over(trailing_window), F.lit(0))
        for name in ("attempts", "failures")
    )
    rate, failures = F.col("rate"), F.col("failures")
    expected = F.col("attempts") * rate
    threshold = expected + SPIKE_DEVIATIONS * F.sqrt(expected * (1 - rate))
    return (
        count_attempts(pings, submission_hour())
        .withColumn("rate", (trailing_failures + 1) / (trailing_attempts + 2))
        .withColumn("expected_failures", expected)
        .withColumn("spike", (failures >= SPIKE_FAILURES) & (failures > threshold))
        .drop("rate")
    )


def find_frequent_itemsets(pings: DataFrame, min_support_percent: int = 5) -> DataFrame:
    """Find sets of failed components that meet the minimum support among clients with failures.

    ``lift`` is a set's support relative to that expected under independent failures. Clients are
    pre-aggregated by failure set, so the cost of enumerating subsets is independent of client count.
    """
    mask_counts = checkpointed(
        count_clients_by_failure_mask(get_clients_with_failures(pings))
    )
    component_counts = (
        F.sum(F.when(has("failed", c), F.col("clients"))).alias(c) for c in COMPONENTS
    )
    marginals = mask_counts.agg(
        F.struct(F.sum("clients").alias("troubled"), *component_counts)
    ).scalar()

    total_failed_clients = F.col("margins.troubled")
    support = F.col("clients") / total_failed_clients
    expected_support = math.prod(
        F.when(
            has("subset", name), F.col(f"margins.{name}") / total_failed_clients
        ).otherwise(1.0)
        for name in COMPONENTS
    )
    return (
        mask_counts.withColumn(
            "subset", F.explode(F.sequence(F.lit(1), F.lit(ALL_COMPONENTS_MASK)))
        )
        .filter(F.col("subset").bitwiseAND(F.col("failed")) == F.col("subset"))
        .groupBy("subset")
        .agg(F.sum("clients").alias("clients"))
        .withColumn("margins", marginals)
        .filter(F.col("clients") * 100 >= total_failed_clients * min_support_percent)
        .select(
            F.array_join(names("subset"), ",").alias("components"),
            F.bit_count("subset").alias("set_size"),
            "clients",
            support.alias("support"),
            (support / expected_support).alias("lift"),
        )
    )
