"""Numeric and boolean column helpers."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR, returning false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def sum_of(terms: Iterable[Column]) -> Column:
    return reduce(operator.add, terms)


def floor_to(value: Column | str, step: int) -> Column:
    """Round ``value`` down to a multiple of ``step`` without floating-point arithmetic."""
    value = as_column(value)
    return value - F.pmod(value, F.lit(step))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or null if ``denominator`` is 0."""
    return F.try_divide(numerator, denominator)


def checked_bigint(value: Column | str) -> Column:
    """Cast an integral decimal to bigint, raising on overflow even when ANSI mode is off."""
    value = as_column(value)
    message = F.concat(value.cast("string"), F.lit(" does not fit into 64 bits"))
    return F.when(
        value.isNotNull(), F.coalesce(value.try_cast("bigint"), F.raise_error(message))
    )


def parse_digits(text: Column | str, max_digits: int) -> Column:
    """Parse a string of 1 to ``max_digits`` ASCII digits as a bigint; return null otherwise."""
    text = as_column(text)
    return F.when(text.rlike(rf"\A[0-9]{{1,{max_digits}}}\z"), text.try_cast("bigint"))
