"""Report storage tables and the predicates that select the rows served by each view.

Components deployed together share a stable table, so a single scan of the pings loads them all.
Redeploying a subset gives those components their own table, with its own loaded dates, and leaves
the other components' files untouched. Live tables are shared in the same way.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pingtally.dates import DateRange, merge_into_ranges
from pingtally.plans.catalog import Report
from pingtally.sinks.tables import DatedTable, ParquetTable, SnapshotTable
from pingtally.sinks.versions import WHOLE_REPORT, Share, TableVersions
from pingtally.sources.pings import LIVE, STABLE


class StableTable(DatedTable):
    """Historical rows for a report's ``parts``: either selected components or the whole report.

    ``of_one_run`` lists the dates backfilled as a single run. Every other date is its own run.
    """

    def __init__(self, spark: SparkSession, share: Share, schema: StructType):
        super().__init__(spark, share.path, schema)
        self.parts = share.parts
        run_bounds = [date.fromisoformat(day) for day in share.notes.get("one_run", ())]
        self.of_one_run = DateRange(*run_bounds).dates() if run_bounds else []


class LiveTable(SnapshotTable):
    """The latest snapshot of a report's live results."""

    def __init__(self, spark: SparkSession, path: str, report: Report):
        super().__init__(spark, path, report.schema)
        self.versions = TableVersions(self.folder, report.parts)

    def pieces(self) -> list[TableSlice]:
        return [
            TableSlice(
                LIVE,
                ParquetTable(self.spark, share.path, self.schema),
                _component_predicate(share.parts),
            )
            for share in self.versions.shares()
        ]

    def read(self) -> DataFrame:
        return reduce(
            DataFrame.unionByName, (table_slice.read() for table_slice in self.pieces())
        )


class TableSlice(NamedTuple):
    """The subset of a table served by a view, defined by the SQL predicate ``condition``."""

    side: str
    table: ParquetTable
    condition: str

    def read(self) -> DataFrame:
        return self.table.read().filter(self.condition)


def get_served_slices(
    stable_tables: Sequence[StableTable], live_table: LiveTable
) -> list[TableSlice]:
    """Return stable slices for each component's stored dates and live slices for all other dates.

    No date is served twice, and a date whose load was missed is still served from live. Predicates
    use literals, so a filter on ``date`` prunes the side that cannot match.
    """
    stable_slices = [
        TableSlice(
            STABLE,
            t,
            f"{_component_predicate(t.parts)} AND {_date_predicate(t.dates())}",
        )
        for t in stable_tables
    ]
    stable_predicate = " OR ".join(
        table_slice.condition for table_slice in stable_slices
    )
    return stable_slices + [
        table_slice._replace(
            condition=f"{table_slice.condition} AND NOT ({stable_predicate})"
        )
        for table_slice in live_table.pieces()
    ]


def _component_predicate(parts: Sequence[str]) -> str:
    return (
        "true"
        if tuple(parts) == WHOLE_REPORT
        else f"component IN ({', '.join(map(repr, parts))})"
    )


def _date_predicate(dates: Sequence[date]) -> str:
    range_predicates = (
        f"`date` >= DATE '{r.first}' AND `date` <= DATE '{r.last}'"
        for r in merge_into_ranges(dates)
    )
    return f"({' OR '.join(range_predicates) or 'false'})"
