"""Component sets encoded as bitmasks.

A mask is a single small integer regardless of how many components it contains, and ``bit_or``
unions masks in a regular hash aggregate. This keeps rows narrow in per-client shuffles. Functions
in this module take masks by column name.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from pingtally.functions.arithmetic import sum_of
from pingtally.functions.caching import built_once
from pingtally.sources.schemas import COMPONENTS

POSITIONS = {component: position for position, component in enumerate(COMPONENTS)}
BITS = {component: 1 << position for component, position in POSITIONS.items()}
ALL_COMPONENTS_MASK = sum(BITS.values())


def mask_where(condition: Callable[[str], Column]) -> Column:
    """Build a bitmask of the components for which ``condition`` is true, treating null as false."""
    return sum_of(
        F.when(condition(name), bit).otherwise(0) for name, bit in BITS.items()
    )


@built_once
def has(mask: str, component: str) -> Column:
    return F.col(mask).bitwiseAND(BITS[component]) != 0


@built_once
def names(mask: str) -> Column:
    """Decode a bitmask into a sorted array of component names."""
    name_exprs = [
        F.when(has(mask, name), name).otherwise("") for name in sorted(COMPONENTS)
    ]
    return F.array_remove(F.array(*name_exprs), "")


def outcome(failed: str) -> Column:
    """Return 'success' if no component failed, 'failure' if all did, and 'partial' otherwise."""
    return (
        F.when(F.col(failed) == 0, "success")
        .when(F.col(failed) == ALL_COMPONENTS_MASK, "failure")
        .otherwise("partial")
    )


@built_once
def outcome_counts(failed: str) -> tuple[Column, ...]:
    """Return aggregate expressions for the total row count and the count per outcome."""
    mask = F.col(failed)
    return (
        F.count("*").alias("attempts"),
        F.count_if(mask == 0).alias("successes"),
        F.count_if(~mask.isin(0, ALL_COMPONENTS_MASK)).alias("partial_successes"),
        F.count_if(mask == ALL_COMPONENTS_MASK).alias("failures"),
    )
