"""Attribute failure spikes to a few combinations of build, version, device, OS and failure reason.

Failures during a spike are compared with those expected from the baseline rate of each device and
OS in the preceding period, so a mix shift towards less reliable devices is not reported as a cause.
Every observed combination is scored with the expectation-based Poisson scan statistic (Neill et
al., 2005), which favors the most specific combination that still covers the excess. The top-scoring
one is reported, its excess is removed from the data, and the search repeats. This prevents the same
cause from being reported twice under different descriptions.
"""

from __future__ import annotations

import itertools
import math
import operator
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pingtally.functions.arithmetic import sum_of
from pingtally.functions.time import HOUR_SECONDS, submission_hour, utc_date
from pingtally.models.change_points import segment_by_failure_rate
from pingtally.operators.clients import filter_identified_clients
from pingtally.operators.components import unpivot_component_attempts
from pingtally.operators.documents import PING_ORDER
from pingtally.operators.reasons import with_label
from pingtally.operators.sequences import Sequences
from pingtally.sinks.scratch import checkpointed, stored

SPIKE_KEY = ["component", "first_hour"]
SEGMENT_COLUMNS = ["app_build", "version", "device_model", "os_version"]
CONDITION_COLUMNS = [*SEGMENT_COLUMNS, "failure_reason"]
_CELL_KEY = ["in_rise", *SPIKE_KEY, *CONDITION_COLUMNS, "failed"]

# Placeholder for a value missing from the ping. In a cause, null means "any value".
MISSING_VALUE_LABEL = "(not given)"

# Minimum share of a cause's failures for a reason to be listed in ``leading_reasons``.
_MIN_REASON_SHARE = 0.2

# Minimum penalized log-likelihood ratio for a cause, and the penalty for each of its conditions.
MIN_EVIDENCE, CONDITION_COST = 10.0, 3.0

# Pseudo-count of attempts used to smooth a device's baseline rate towards the overall rate.
_PRIOR_ATTEMPTS = 50

# Counting distinct clients holds one entry per client and cell in a task: up to 22 per ping.
_PINGS_PER_TASK = 100_000


def find_failure_spikes(pings: DataFrame) -> DataFrame:
    """Find the stable periods in which a component's failure rate exceeds the previous period's.

    A spike lasts from ``first_hour`` through ``last_hour``, and the preceding baseline period
    starts at ``usual_from``. Consecutive spikes share the same ``climb`` ID.
    """
    # The window input has only one row per period.
    component_window = Window.partitionBy("component").orderBy("first_hour")
    is_spike = F.coalesce(
        F.col("failure_rate") > F.lag("failure_rate").over(component_window),
        F.lit(False),
    )
    return (
        segment_by_failure_rate(filter_identified_clients(pings))
        .withColumns(
            {
                "rises": is_spike,
                "usual_from": F.lag("first_hour").over(component_window),
            }
        )
        .withColumn("climb", F.count_if(~F.col("rises")).over(component_window))
        .filter("rises")
        .select(*SPIKE_KEY, "last_hour", "usual_from", "climb")
    )


def find_root_causes(
    pings: DataFrame, reasons: DataFrame, spikes: DataFrame
) -> DataFrame:
    """Find all causes that meet the evidence threshold for ``spikes`` from ``find_failure_spikes``.

    ``rank`` is the order in which a spike's causes were found. ``failures`` counts a combination's
    failures not explained by an earlier cause, and ``excess_failures`` those above expectation.
    ``leading_reasons`` lists their most frequent reasons, which describe a spike that affects all
    segments equally. A cause shared by several spikes in one ``climb``, such as a build being
    rolled out, is listed once.
    """
    # The date range bounds the number of spikes, spike hours and causes per rank.
    spikes = F.broadcast(checkpointed(spikes))
    cells = checkpointed(
        _with_expected_failures(checkpointed(_build_cells(pings, reasons, spikes)))
    )

    ranked_causes = []
    for rank in itertools.count(1):
        # A checkpoint would inherit the cells' size estimate, which each join would then square.
        causes = stored(_select_top_causes(cells))
        cells_with_causes = _with_cause_coverage(cells, F.broadcast(causes))
        causes_with_reasons = causes.join(
            _get_top_failure_reasons(cells_with_causes), SPIKE_KEY, "left"
        )
        # Materialize now so the result's lineage does not retain every iteration's cells and joins.
        ranked_causes.append(
            stored(causes_with_reasons).withColumn("rank", F.lit(rank))
        )
        if causes.isEmpty():
            break
        cells = checkpointed(_discount_explained_failures(cells_with_causes))

    condition_labels = (
        F.concat(F.lit(f"{name} = "), name)
        for name in ["component", *CONDITION_COLUMNS]
    )
    reason_summary = F.concat(
        F.lit("mostly "), F.nullif(F.array_join("leading_reasons", " and "), F.lit(""))
    )
    has_no_conditions = F.coalesce(*CONDITION_COLUMNS).isNull()
    sum_cols = ("attempts", "failures", "expected_failures", "evidence")
    leading_reasons = F.array_sort(
        F.array_distinct(F.flatten(F.collect_list("leading_reasons")))
    )
    return (
        reduce(DataFrame.unionByName, ranked_causes)
        .join(spikes, SPIKE_KEY)
        .groupBy("component", "climb", *CONDITION_COLUMNS)
        .agg(
            *(F.min(name).alias(name) for name in ("rank", "first_hour")),
            F.max("last_hour").alias("last_hour"),
            *(F.sum(name).alias(name) for name in sum_cols),
            leading_reasons.alias("leading_reasons"),
        )
        .select(
            "component",
            "rank",
            F.concat_ws(
                ", ", *condition_labels, F.when(has_no_conditions, reason_summary)
            ).alias("cause"),
            *CONDITION_COLUMNS,
            "leading_reasons",
            utc_date("first_hour").alias("first_date"),
            utc_date("last_hour").alias("last_date"),
            *("first_hour", "last_hour", *sum_cols),
            (F.col("failures") - F.col("expected_failures")).alias("excess_failures"),
        )
    )


def _build_cells(pings: DataFrame, reasons: DataFrame, spikes: DataFrame) -> DataFrame:
    """Count ``attempts`` per spike, segment and outcome; ``in_rise`` is false for baseline hours.

    Each client counts once per cell, so a single device in a retry loop does not look like a trend.
    """
    epoch_seconds = F.sequence(
        *map(F.unix_seconds, ("usual_from", "last_hour")), F.lit(HOUR_SECONDS)
    )
    hours = spikes.select(
        *SPIKE_KEY,
        F.explode(F.transform(epoch_seconds, F.timestamp_seconds)).alias("hour"),
    )
    counts = (
        reduce(
            DataFrame.unionByName,
            (
                _count_clients_per_cell(subset, hours)
                for subset in _repartition_by_client(pings)
            ),
        )
        .groupBy(*_CELL_KEY)
        .agg(F.sum("attempts").alias("attempts"))
    )
    return with_label(counts, reasons, "failure_reason", "failure").fillna(
        MISSING_VALUE_LABEL, CONDITION_COLUMNS
    )


def _repartition_by_client(pings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split identified pings into those of regular and hot clients, with few clients per task.

    Regular clients are hash-partitioned, with a partition count that scales with the input. The few
    hot clients keep their input partitioning, so their duplicates are removed before any shuffle.
    """
    identified_pings = filter_identified_clients(pings).select(
        "submission_timestamp", "client_info.*", "metrics"
    )
    is_hot_key = Sequences.sampled(identified_pings, ["client_id"], PING_ORDER).heavy
    parallelism = pings.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(pings.count() / _PINGS_PER_TASK))
    return identified_pings.filter(~is_hot_key).repartition(
        num_partitions, "client_id"
    ), identified_pings.filter(is_hot_key)


def _count_clients_per_cell(pings: DataFrame, hours: DataFrame) -> DataFrame:
    client_cols = ("client_id", "app_build", "device_model", "os_version")
    return (
        unpivot_component_attempts(pings, submission_hour(), *client_cols)
        .join(F.broadcast(hours), ["component", "hour"])
        .withColumn("in_rise", F.col("hour") >= F.col("first_hour"))
        .withColumn("failure_reason", F.when(F.col("failed"), F.col("failure_reason")))
        .groupBy(*_CELL_KEY)
        .agg(F.count_distinct("client_id").alias("attempts"))
    )


def _with_expected_failures(cells: DataFrame) -> DataFrame:
    """Return the spike-period cells with expected failures estimated from the baseline period.

    ``expected`` is the cell's attempts times the baseline failure rate of its device and OS, and
    ``share`` is its reason's fraction of baseline failures. ``dispersion`` is the factor by which
    sampling noise in the baseline inflates the variance of the excess.
    """
    is_baseline = ~F.col("in_rise")
    failed = F.col("failed")
    conditions = {
        "tried": is_baseline,
        "lost": is_baseline & failed,
        "tried_in_rise": ~is_baseline,
    }
    sums = {
        name: F.sum(F.col("attempts") * condition.cast("int"))
        for name, condition in conditions.items()
    }

    # The first window spans a component's reasons, the second a single device's builds and reasons.
    baseline_attempts, baseline_failures, spike_attempts = (
        F.sum(name).over(Window.partitionBy(*SPIKE_KEY)) for name in sums
    )
    reason_stats = (
        cells.groupBy(*SPIKE_KEY, "failure_reason")
        .agg(*(total.alias(name) for name, total in sums.items()))
        .withColumn("overall_rate", (baseline_failures + 1) / (baseline_attempts + 2))
        .withColumn("share", (F.col("lost") + 1) / (baseline_failures + 1))
        .withColumn("dispersion", 1 + spike_attempts / (baseline_attempts + 1))
        .drop(*sums)
    )
    device_window = Window.partitionBy(*SPIKE_KEY, "device_model", "os_version")
    smoothed_failures = sums["lost"].over(device_window) + _PRIOR_ATTEMPTS * F.col(
        "overall_rate"
    )
    baseline_rate = smoothed_failures / (
        sums["tried"].over(device_window) + _PRIOR_ATTEMPTS
    )
    return (
        cells.join(reason_stats, [*SPIKE_KEY, "failure_reason"])
        .withColumn("expected", F.col("attempts") * baseline_rate)
        .withColumn("failures", F.col("attempts") * failed.cast("double"))
        .filter("in_rise")
    )


def _select_top_causes(cells: DataFrame) -> DataFrame:
    """Return each spike's top-scoring combination, if it meets the evidence threshold."""
    grouping_sets = [
        [
            *SPIKE_KEY,
            *(
                name
                for index, name in enumerate(CONDITION_COLUMNS)
                if mask >> index & 1
            ),
        ]
        for mask in range(2 ** len(CONDITION_COLUMNS))
    ]
    combinations = cells.groupingSets(
        grouping_sets, *SPIKE_KEY, *CONDITION_COLUMNS
    ).agg(
        *(F.sum(name).alias(name) for name in ("attempts", "failures", "expected")),
        *(F.max(name).alias(name) for name in ("share", "dispersion")),
    )
    # Measure each reason against all attempts in its segment; max picks out the subtotal row.
    segment_window = Window.partitionBy(*SPIKE_KEY, *SEGMENT_COLUMNS)
    share = F.when(F.isnotnull("failure_reason"), F.col("share")).otherwise(1.0)

    observed = F.col("failures")
    expected = F.col("expected_failures")
    log_likelihood_ratio = observed * F.log(observed / expected) - (observed - expected)
    num_conditions = sum_of(F.isnotnull(name).cast("int") for name in CONDITION_COLUMNS)
    evidence = (
        log_likelihood_ratio / F.col("dispersion") - CONDITION_COST * num_conditions
    )
    top_cause = F.max(
        F.struct(
            "evidence", *CONDITION_COLUMNS, "attempts", "failures", "expected_failures"
        )
    )
    return (
        combinations.withColumn("attempts", F.max("attempts").over(segment_window))
        .withColumn("expected_failures", F.max("expected").over(segment_window) * share)
        # Round so that ties are broken by the conditions, not by floating-point summation order.
        .withColumn("evidence", F.round(evidence, 6))
        .filter((observed > expected) & (F.col("evidence") >= MIN_EVIDENCE))
        .groupBy(*SPIKE_KEY)
        .agg(top_cause.alias("best"))
        .select(*SPIKE_KEY, "best.*")
    )


def _with_cause_coverage(cells: DataFrame, causes: DataFrame) -> DataFrame:
    """Inner-join cells to their spike's ``cause``, and flag those it matches in ``covers``."""
    matches = (
        F.coalesce(F.col(f"cause.{name}") == F.col(name), F.lit(True))
        for name in CONDITION_COLUMNS
    )
    joined = cells.join(
        causes.select(*SPIKE_KEY, F.struct("*").alias("cause")), SPIKE_KEY
    )
    return joined.withColumn("covers", reduce(operator.and_, matches))


def _get_top_failure_reasons(cells_with_causes: DataFrame) -> DataFrame:
    return (
        cells_with_causes.filter("covers")
        .groupBy(*SPIKE_KEY, "failure_reason")
        .agg(F.sum(F.col("failures") / F.col("cause.failures")).alias("part"))
        .filter(F.col("part") >= _MIN_REASON_SHARE)
        .groupBy(*SPIKE_KEY)
        .agg(F.collect_list("failure_reason").alias("leading_reasons"))
    )


def _discount_explained_failures(cells_with_causes: DataFrame) -> DataFrame:
    """Scale the failures covered by a cause down to the expected count."""
    factor = F.col("cause.expected_failures") / F.col("cause.failures")
    remaining_failures = F.col("failures") * F.when(F.col("covers"), factor).otherwise(
        1.0
    )
    return cells_with_causes.withColumn("failures", remaining_failures).drop(
        "cause", "covers"
    )
