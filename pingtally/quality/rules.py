"""Validate migration pings against the reports' assumptions and quarantine invalid ones."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pingtally.functions.arithmetic import any_of
from pingtally.functions.caching import built_once
from pingtally.functions.metrics import (
    VERSION_KEYS,
    duration,
    failure_code,
    flag,
    success_code,
)
from pingtally.sinks.tables import write_new_table
from pingtally.sources.schemas import COMPONENTS


@built_once
def rules() -> dict[str, Column]:
    """Map each violation name to a condition that is true for pings with that violation."""
    version_keys = F.array_compact(VERSION_KEYS)
    return {
        "no_client": _is_null_or_empty("client_info.client_id"),
        "no_build": _is_null_or_empty("client_info.app_build"),
        "no_flags": F.coalesce(*map(flag, COMPONENTS)).isNull(),
        "failure_without_code": _any_component(
            lambda c: flag(c) & failure_code(c).isNull()
        ),
        "code_without_failure": _any_component(
            lambda c: failure_code(c).isNotNull() & ~flag(c).eqNullSafe(True)
        ),
        "both_codes": _any_component(
            lambda c: failure_code(c).isNotNull() & success_code(c).isNotNull()
        ),
        "negative_duration": F.least(*map(duration, COMPONENTS)) < 0,
        "repeated_version_key": F.size(F.array_distinct(version_keys))
        < F.size(version_keys),
    }


def _is_null_or_empty(field: str) -> Column:
    return F.col(field).isNull() | (F.col(field) == "")


def _any_component(condition: Callable[[str], Column]) -> Column:
    return any_of(map(condition, COMPONENTS))


def find_violating_pings(pings: DataFrame) -> DataFrame:
    """Return invalid pings with all their columns, listing violated rules in ``broken_rules``."""
    violation_labels = (
        F.when(is_violated, name).otherwise("") for name, is_violated in rules().items()
    )
    checked_pings = pings.withColumn(
        "broken_rules", F.array_remove(F.array(*violation_labels), "")
    )
    return checked_pings.filter(F.size("broken_rules") > 0)


def quarantine_violations(pings: DataFrame, path: str) -> DataFrame:
    """Write invalid pings to a new quarantine table and count violations per date and rule.

    The rules are evaluated only for the write. Violations are counted from the quarantine table,
    and the daily totals read only the ``date`` column of ``pings``.
    """
    quarantined = write_new_table(find_violating_pings(pings), path, "date").select(
        "date", "broken_rules"
    )
    violation_counts = (
        F.count_if(F.array_contains("broken_rules", name)).alias(name)
        for name in rules()
    )
    return (
        pings.select("date")
        .unionByName(quarantined, allowMissingColumns=True)
        .groupBy("date")
        .agg(
            F.count_if(F.col("broken_rules").isNull()).alias("pings"), *violation_counts
        )
        .unpivot(["date", "pings"], list(rules()), "rule", "violations")
        .select("date", "rule", "pings", "violations")
    )
