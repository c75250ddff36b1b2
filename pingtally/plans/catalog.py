"""Report definitions for a deployment: names, schemas and input ping types."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingtally.dates import DateRange
from pingtally.operators.activity import build_client_activity
from pingtally.reports import attempts, clients, components, durations
from pingtally.reports.grain import Grain
from pingtally.sinks.versions import WHOLE_REPORT
from pingtally.sources.pings import PING_KINDS, LIVE, STABLE, PingSource
from pingtally.sources.schemas import COMPONENTS


@dataclass(frozen=True)
class RunContext:
    """Inputs to a report run: the side (stable or live), date ranges and optional cutoff time."""

    source: PingSource
    side: str
    within: Sequence[DateRange]
    before: datetime | None = None
    grain: Grain = Grain.RANGE
    components: Sequence[str] = COMPONENTS

    def dates(self) -> list[date]:
        return [day for date_range in self.within for day in date_range.dates()]

    def pings(self, kind: str = "migration") -> DataFrame:
        pings = self.source.pings(kind, self.side, self.within)
        return (
            pings.filter(F.col("submission_timestamp") < self.before)
            if self.before
            else pings
        )

    def activity(self) -> DataFrame:
        legacy_pings = self.source.of_legacy_app(self.pings("core"))
        return build_client_activity(self.pings(), self.pings("baseline"), legacy_pings)


@dataclass(frozen=True)
class Report:
    """A report with a ``date`` column, computed from the ping types listed in ``kinds``."""

    name: str
    schema: str
    compute: Callable[[RunContext], DataFrame]
    per_component: bool = False
    kinds: Sequence[str] = ("migration",)

    @property
    def parts(self) -> Sequence[str]:
        """The names of the report's independently deployable result sets."""
        return COMPONENTS if self.per_component else WHOLE_REPORT


def _hourly_client_totals(run: RunContext) -> DataFrame:
    """Compute hourly client totals. Live runs also include the new app's stable pings."""
    activity_df = run.activity()
    if run.side == LIVE:
        activity_df = activity_df.unionByName(
            replace(run, side=STABLE).activity().filter("migrated")
        )
    return clients.hourly_client_totals(activity_df)


_MINUTE_SCHEMA = "date date, minute timestamp"
_CELL_SCHEMA = f"{_MINUTE_SCHEMA}, component string, version string"
_OUTCOMES_SCHEMA = (
    "attempts bigint, successes bigint, partial_successes bigint, failures bigint"
)

ATTEMPTS_BY_MINUTE = Report(
    "attempts_by_minute",
    f"{_MINUTE_SCHEMA}, {_OUTCOMES_SCHEMA}",
    lambda run: attempts.attempts_by_minute(run.pings(), run.grain),
)
ATTEMPTS_BY_MINUTE_BUILD = Report(
    "attempts_by_minute_build",
    f"{_MINUTE_SCHEMA}, app_build string, {_OUTCOMES_SCHEMA}",
    lambda run: attempts.attempts_by_minute_build(run.pings(), run.grain),
)
COMPONENT_FAILURE_COUNTS = Report(
    "component_failure_counts",
    ", ".join(
        [
            _MINUTE_SCHEMA,
            *(f"{name} bigint" for name in attempts.FAILED_COUNT_COLUMNS.values()),
        ]
    ),
    lambda run: attempts.component_failure_counts(run.pings(), run.grain),
)
HOURLY_CLIENT_TOTALS = Report(
    "hourly_client_totals",
    "date date, hour timestamp, "
    "migrated_client_count bigint, unmigrated_client_count bigint, client_count bigint",
    _hourly_client_totals,
    kinds=PING_KINDS,
)
TOTAL_DURATION_HISTOGRAM = Report(
    "total_duration_histogram",
    "date date, bucket bigint, count bigint",
    lambda run: durations.total_duration_histogram(run.pings(), run.grain),
)
COMPONENT_ATTEMPTS = Report(
    "component_attempts",
    f"{_CELL_SCHEMA}, attempts bigint, retries bigint, failures bigint, successes bigint",
    lambda run: components.component_attempts(run.pings(), run.grain, run.components),
    per_component=True,
)
COMPONENT_FAILURE_REASONS = Report(
    "component_failure_reasons",
    f"{_CELL_SCHEMA}, failure_reason string, count bigint",
    lambda run: components.component_reasons(
        run.pings(), run.source.reasons, "failure", run.components
    ),
    per_component=True,
)
COMPONENT_SUCCESS_REASONS = Report(
    "component_success_reasons",
    f"{_CELL_SCHEMA}, success_reason string, count bigint",
    lambda run: components.component_reasons(
        run.pings(), run.source.reasons, "success", run.components
    ),
    per_component=True,
)
COMPONENT_DURATION_HISTOGRAM = Report(
    "component_duration_histogram",
    f"{_CELL_SCHEMA}, bucket bigint, count bigint",
    lambda run: durations.component_duration_histogram(run.pings(), run.components),
    per_component=True,
)

REPORTS = {
    report.name: report
    for report in (
        ATTEMPTS_BY_MINUTE,
        ATTEMPTS_BY_MINUTE_BUILD,
        COMPONENT_FAILURE_COUNTS,
        HOURLY_CLIENT_TOTALS,
        TOTAL_DURATION_HISTOGRAM,
        COMPONENT_ATTEMPTS,
        COMPONENT_FAILURE_REASONS,
        COMPONENT_SUCCESS_REASONS,
        COMPONENT_DURATION_HISTOGRAM,
    )
}


class UnknownSelection(ValueError):
    """Raised when the requested report or component does not match any result set."""


def select_reports(
    name: str | None = None, component: str | None = None
) -> list[Report]:
    """Validate ``name`` and ``component``, then return the named report, or all by default."""
    if name is not None and name not in REPORTS:
        raise UnknownSelection(
            f"unknown report {name!r}; choose from {', '.join(REPORTS)}"
        )
    if component is not None:
        if name is None or not REPORTS[name].per_component:
            raise UnknownSelection(
                "a component can only be chosen for a per-component report"
            )
        if component not in COMPONENTS:
            valid_components = ", ".join(COMPONENTS)
            raise UnknownSelection(
                f"unknown component {component!r}; choose from {valid_components}"
            )
    return list(REPORTS.values()) if name is None else [REPORTS[name]]
