"""Date utilities. All dates in this library are UTC, and "today" is always an argument."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta, timezone

DAY = timedelta(days=1)

# Default reporting period for the predefined queries.
HISTORY_START = date(2020, 1, 10)
TODAY = date(2020, 2, 9)


def current_date() -> date:
    """Return the current UTC date, for the CLI and for streams that run across midnight."""
    return datetime.now(timezone.utc).date()


def midnight(day: date) -> datetime:
    """Return the start of ``day`` as a UTC datetime."""
    return datetime.combine(day, time.min, timezone.utc)


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range, with no lower bound if ``first`` is None."""

    first: date | None
    last: date

    @classmethod
    def day(cls, day: date) -> DateRange:
        return cls(day, day)

    @classmethod
    def through(cls, last: date) -> DateRange:
        return cls(None, last)

    def with_windows(self, windows: Iterable[int]) -> DateRange:
        """Return the range extended backwards to cover the longest trailing window, in days."""
        return DateRange(self.first - (max(windows) - 1) * DAY, self.last)

    def dates(self) -> list[date]:
        """Return every date in the range in order, or an empty list if ``last < first``."""
        if self.first is None:
            raise ValueError("a range without a first date cannot be listed")
        return [
            self.first + offset * DAY
            for offset in range((self.last - self.first).days + 1)
        ]


def merge_into_ranges(dates: Iterable[date]) -> list[DateRange]:
    """Merge the dates into the fewest contiguous ranges that cover exactly those dates."""
    ranges: list[DateRange] = []
    for day in sorted(set(dates)):
        if ranges and ranges[-1].last + DAY == day:
            ranges[-1] = DateRange(ranges[-1].first, day)
        else:
            ranges.append(DateRange.day(day))
    return ranges
