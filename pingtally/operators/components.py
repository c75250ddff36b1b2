"""Unpivot wide rows with one value per component into one row per component."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pingtally.functions import metrics
from pingtally.functions.caching import built_once
from pingtally.operators.documents import PING_ORDER
from pingtally.sources.schemas import COMPONENTS


def per_component(
    df: DataFrame,
    *keep_cols: Column | str,
    components: Sequence[str] = COMPONENTS,
    **column_builders: Callable[[str], Column],
) -> DataFrame:
    """Explode each row per component into ``keep_cols``, ``component`` and one column per builder.

    Each of the ``column_builders`` maps a component name to its column expression.
    """
    arrays = {
        name: F.array(*map(builder, components))
        for name, builder in column_builders.items()
    }
    return _explode_metric_arrays(df, keep_cols, components, arrays).drop("position")


def explode_component_mask(df: DataFrame, mask_col: str, *prefixes: str) -> DataFrame:
    """Emit each row once per bit set in ``mask_col``, adding ``component`` and ``position``.

    Each prefix identifies a set of columns named ``<prefix>_<component>``. The value for the row's
    component is added as a column named after the prefix.
    """
    arrays = {
        prefix: F.array(*(f"{prefix}_{component}" for component in COMPONENTS))
        for prefix in prefixes
    }
    exploded = _explode_metric_arrays(
        df.filter(F.col(mask_col) != 0), ["*"], COMPONENTS, arrays
    )
    return exploded.filter(F.getbit(mask_col, "position") == 1)


def unpivot_components(
    pings: DataFrame, *keep_cols: Column | str, components: Sequence[str] = COMPONENTS
) -> DataFrame:
    """Unpivot migration pings to one row per ping and component in a single scan.

    The output has ``keep_cols``, ``component``, ``any_failures``, ``failure_reason``,
    ``success_reason``, ``duration``, ``version`` and ``attempted``. Metrics that are unused
    downstream are pruned from the scan.
    """
    keys = F.col(metrics.VERSION_KEYS)
    values = F.col(metrics.VERSION_VALUES)
    selected_cols = [*keep_cols, keys.alias("keys"), values.alias("values")]
    exploded = _explode_metric_arrays(
        pings, selected_cols, components, _build_metric_arrays(tuple(components))
    )
    attempted = F.isnotnull("any_failures") | F.isnotnull("version") | F.col("implied")
    return (
        exploded.withColumn(
            "version", metrics.first_value_for("keys", "values", F.col("component"))
        )
        .withColumn("attempted", attempted)
        .drop("keys", "values", "position", "implied")
    )


def unpivot_component_attempts(
    pings: DataFrame, *keep_cols: Column | str, components: Sequence[str] = COMPONENTS
) -> DataFrame:
    """Filter ``unpivot_components`` to attempts, fill in default versions and add ``failed``."""
    attempts = unpivot_components(pings, *keep_cols, components=components).filter(
        "attempted"
    )
    return attempts.withColumns(
        {
            "version": metrics.version_or_default("version"),
            "failed": F.col("any_failures").eqNullSafe(True),
        }
    )


def count_attempts(pings: DataFrame, group_col: Column) -> DataFrame:
    """Count ``attempts`` and ``failures`` by ``component`` and one named ping-level expression."""
    return unpivot_attempt_counts(count_attempts_wide(pings, group_col))


def count_attempts_wide(pings: DataFrame, group_col: Column) -> DataFrame:
    """Compute ``count_attempts`` as one row per ``group_col`` value, without exploding pings."""
    return pings.groupBy(group_col).agg(
        F.array(*(F.count_if(metrics.attempted(name)) for name in COMPONENTS)).alias(
            "attempts"
        ),
        F.array(*(F.count_if(metrics.flag(name)) for name in COMPONENTS)).alias(
            "failures"
        ),
    )


def unpivot_attempt_counts(wide_counts: DataFrame) -> DataFrame:
    """Unpivot each ``count_attempts_wide`` row into one row per component that has attempts."""
    arrays = {name: F.col(name) for name in ("attempts", "failures")}
    counts = _explode_metric_arrays(
        wide_counts, wide_counts.columns[:1], COMPONENTS, arrays
    )
    return counts.filter(F.col("attempts") > 0).select(
        "component", *wide_counts.columns
    )


@built_once
def stated(value: str) -> Column:
    """Wrap the ``value`` column in a struct that sorts in ping order; null if the value is null.

    ``min`` and ``max`` of the struct give the first and last non-null value, and can be reapplied
    to merge partial aggregates.
    """
    return F.when(
        F.isnotnull(value), F.struct(*PING_ORDER, F.col(value).alias("value"))
    )


@built_once
def _build_metric_arrays(components: tuple[str, ...]) -> dict[str, Column]:
    column_builders = {
        "any_failures": metrics.flag,
        "failure_reason": metrics.failure_code,
        "success_reason": metrics.success_code,
        "duration": metrics.duration,
        "implied": metrics.implied_attempt,
    }
    return {
        name: F.array(*map(builder, components))
        for name, builder in column_builders.items()
    }


def _explode_metric_arrays(
    df: DataFrame,
    keep_cols: Sequence[Column | str],
    components: Sequence[str],
    arrays: dict[str, Column],
) -> DataFrame:
    """Explode only the component names, and look up each value in its array by position.

    Unlike exploding an array of structs, this preserves column pruning.
    """
    wide = df.select(
        *keep_cols, *(array.alias(f"all_{name}") for name, array in arrays.items())
    )
    exploded = wide.select("*", _posexplode_components(tuple(components)))
    value_cols = {name: F.get(f"all_{name}", "position") for name in arrays}
    return exploded.withColumns(value_cols).drop(*(f"all_{name}" for name in arrays))


@built_once
def _posexplode_components(components: tuple[str, ...]) -> Column:
    return F.posexplode(F.lit(list(components))).alias("position", "component")
