"""Column expressions that extract per-component metrics from a migration ping."""

from __future__ import annotations


from pyspark.sql import Column
from pyspark.sql import functions as F

from pingtally.functions.arithmetic import as_column, sum_of
from pingtally.functions.caching import built_once
from pingtally.functions.component_sets import mask_where
from pingtally.sources import schemas

VERSION_KEYS = f"metrics.labeled_string.{schemas.VERSIONS_METRIC}.key"
VERSION_VALUES = f"metrics.labeled_string.{schemas.VERSIONS_METRIC}.value"

# Old builds report the add-ons version under this key. Unversioned attempts default to version 1.
OVERFLOW_KEY = "__other__"
DEFAULT_VERSION = "1"


@built_once
def flag(component: str) -> Column:
    """Return true if the component failed, false if it did not, or null if not reported."""
    return F.col(f"metrics.boolean.{schemas.FLAG_METRIC.format(component)}")


def failure_code(component: str) -> Column:
    return F.col(f"metrics.counter.{schemas.FAILURE_CODE_METRIC.format(component)}")


def success_code(component: str) -> Column:
    return F.col(f"metrics.counter.{schemas.SUCCESS_CODE_METRIC.format(component)}")


def duration(component: str) -> Column:
    """Return the component's duration in milliseconds."""
    return F.col(f"metrics.timespan.{schemas.DURATION_METRIC.format(component)}.value")


def first_value_for(
    keys: Column | str, values: Column | str, key: Column | str
) -> Column:
    """Look up the first value for ``key`` in parallel key and value arrays, or null if absent.

    Unlike a map, this tolerates duplicate and null keys. Unlike ``filter``, it supports codegen.
    """
    return F.get(values, F.array_position(keys, key).cast("int") - 1)


@built_once
def version(key: str) -> Column:
    """Look up ``key`` in the ping's list of versions."""
    return first_value_for(VERSION_KEYS, VERSION_VALUES, key)


def version_or_default(reported: Column | str) -> Column:
    return F.coalesce(as_column(reported), F.lit(DEFAULT_VERSION))


def implied_attempt(component: str) -> Column:
    """Infer whether the component ran on old builds that report neither its flag nor version."""
    if component == "settings":
        return success_code(component).isNotNull()
    if component == "addons":
        return version(OVERFLOW_KEY).isNotNull()
    return F.lit(False)


@built_once
def attempted(component: str) -> Column:
    """Return whether the ping records an attempt at the component."""
    return (
        flag(component).isNotNull()
        | version(component).isNotNull()
        | implied_attempt(component)
    )


@built_once
def attempted_version(component: str) -> Column:
    """Return the attempted version of the component, or null if it was not attempted."""
    has_attempt = flag(component).isNotNull() | implied_attempt(component)
    return F.coalesce(version(component), F.when(has_attempt, DEFAULT_VERSION))


@built_once
def attempted_mask() -> Column:
    """Return a bitmask of the components attempted in the ping."""
    return mask_where(attempted)


@built_once
def failed_mask() -> Column:
    """Return a bitmask of the components whose failure flag is true."""
    return mask_where(flag)


@built_once
def codes_of_failures() -> Column:
    """Return an array of failure codes indexed by component position, or null if none failed."""
    codes = (F.when(flag(name), failure_code(name)) for name in schemas.COMPONENTS)
    return F.when(failed_mask() != 0, F.array(*codes))


@built_once
def total_duration() -> Column:
    """Sum the ping's durations as a decimal to avoid overflow, treating null as 0."""
    terms = (F.coalesce(duration(name), F.lit(0)) for name in schemas.COMPONENTS)
    return sum_of(term.cast("decimal(19,0)") for term in terms)
