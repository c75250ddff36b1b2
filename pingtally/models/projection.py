"""Project failure rates for clients that have not yet migrated.

Early adopters use different devices from unmigrated clients. Raking (iterative proportional
fitting) reweights migrated clients to match the OS version and device model distributions of the
unmigrated ones. Clients with the same OS version and model form a stratum and share a weight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingtally.functions.arithmetic import ratio
from pingtally.functions.component_sets import has
from pingtally.functions.metrics import failed_mask
from pingtally.operators.components import per_component
from pingtally.operators.documents import PING_ORDER
from pingtally.sinks.scratch import stored
from pingtally.sources.schemas import COMPONENTS

MARGINS = ("os_version", "device_model")


def project_failure_rates(
    migration_pings: DataFrame, legacy_pings: DataFrame, n_iterations: int = 20
) -> DataFrame:
    """Return each component's observed and reweighted failure rate among migrated clients."""
    client_weight = ratio("weight", "observed")
    totals = _rake_weights(
        stored(_build_strata(migration_pings, legacy_pings)), n_iterations
    ).agg(
        F.sum("observed").alias("observed"),
        F.sum("weight").alias("weight"),
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in COMPONENTS),
        *(
            F.sum(F.col(name) * client_weight).alias(f"weighted_{name}")
            for name in COMPONENTS
        ),
    )
    return per_component(
        totals,
        failed_clients=F.col,
        observed_rate=lambda name: ratio(name, "observed"),
        projected_rate=lambda name: ratio(f"weighted_{name}", "weight"),
    )


def _build_strata(migration_pings: DataFrame, legacy_pings: DataFrame) -> DataFrame:
    """Count migrated, unmigrated and failed clients by their first ping's OS version and model."""
    migration_df = migration_pings.select(
        "client_info.*", *PING_ORDER, failed_mask().alias("failed")
    )
    legacy_df = legacy_pings.select("client_id", *MARGINS, *PING_ORDER)
    migration_first_order = F.struct(F.isnull("failed"), *PING_ORDER)
    return (
        migration_df.unionByName(legacy_df, allowMissingColumns=True)
        .filter(F.col("client_id").isNotNull())
        .groupBy("client_id")
        .agg(
            F.min_by(F.struct(*MARGINS), migration_first_order).alias("cell"),
            F.bit_or("failed").alias("failed"),
        )
        .groupBy(*(f"cell.{margin}" for margin in MARGINS))
        .agg(
            F.count("failed").alias("observed"),
            F.count_if(F.isnull("failed")).alias("waiting"),
            *(F.count_if(has("failed", name)).alias(name) for name in COMPONENTS),
        )
    )


def _rake_weights(strata: DataFrame, n_iterations: int) -> DataFrame:
    """Add each stratum's ``weight``: its observed client count times one raking factor per margin.

    Each step updates one margin's factors from the other's with a join and an aggregation. Only the
    factors are carried between steps, so the strata are never rewritten.
    """
    # Wrap the join keys in structs to make the joins null-safe.
    strata = strata.withColumns({margin: F.struct(margin) for margin in MARGINS})
    first_margin, second_margin = MARGINS

    def compute_factors(margin: str, other_factors: DataFrame) -> DataFrame:
        other_margin, factor_col = other_factors.columns
        weighted_total = F.sum(F.col("observed") * F.col(factor_col))
        scale_factor = F.zeroifnull(F.try_divide(F.sum("waiting"), weighted_total))
        return (
            strata.join(other_factors, other_margin)
            .groupBy(margin)
            .agg(scale_factor.alias(f"by_{margin}"))
        )

    first_factors, second_factors = (
        strata.select(margin, F.lit(1.0).alias(f"by_{margin}")).distinct()
        for margin in MARGINS
    )
    for _ in range(n_iterations):
        first_factors = stored(compute_factors(first_margin, second_factors))
        second_factors = compute_factors(second_margin, first_factors)
    weight = (
        F.col("observed") * F.col(f"by_{first_margin}") * F.col(f"by_{second_margin}")
    )
    return (
        strata.join(first_factors, first_margin)
        .join(second_factors, second_margin)
        .withColumn("weight", weight)
    )
