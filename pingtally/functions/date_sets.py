"""Date sets encoded as bitmaps: arrays of 64-bit words with one bit per date in a range.

A client's full date history fits in a few integers that a regular hash aggregate can build.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pingtally.dates import DateRange

_WORD_BITS = 64


def collect(date_col: Column, date_range: DateRange, span_days: int = 1) -> Column:
    """Aggregate a bitmap over ``date_range``, marking ``span_days`` days starting at each date."""
    offset = F.datediff(date_col, F.lit(date_range.first))
    words = (
        F.bit_or(
            _bits_from(offset - start).bitwiseXOR(
                _bits_from(offset - start + span_days)
            )
        )
        for start in range(0, max(len(date_range.dates()), 1), _WORD_BITS)
    )
    return F.array(*words)


def contains(bitmap_col: str, date_col: str, date_range: DateRange) -> Column:
    """Return whether ``bitmap_col`` contains ``date_col``, which must be within ``date_range``."""
    offset = F.datediff(date_col, F.lit(date_range.first))
    return (
        F.getbit(
            F.get(bitmap_col, F.floor(offset / _WORD_BITS).cast("int")),
            offset % _WORD_BITS,
        )
        == 1
    )


def _bits_from(position: Column) -> Column:
    """Return a word with all bits at or above ``position`` set, or 0 if ``position`` is null."""
    shifted = F.call_function(
        "shiftleft", F.lit(-1).cast("bigint"), F.greatest(position, F.lit(0))
    )
    return F.when(position < _WORD_BITS, shifted).otherwise(0)
