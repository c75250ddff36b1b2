"""Register views in the metastore so dashboards in other sessions can query them."""

from __future__ import annotations

from datetime import date

from pingtally.functions.time import resolving_in_utc
from pingtally.plans.materialize import ReportTables
from pingtally.plans.views import parquet_table_ref, replace_views
from pingtally.sources.pings import LIVE, STABLE, PingSource
from pingtally.sources.schemas import MIGRATION_PING_SCHEMA


def register(tables: ReportTables, database: str) -> None:
    """Register a report's views. Subsequent jobs on its tables keep them up to date."""
    tables.views.register(database)


def register_unified_pings_view(
    source: PingSource, database: str, today: date | None = None
) -> None:
    """Create or update the ``unified_pings`` view. ``today`` defaults to the date at query time.

    Filtering on ``date`` prunes partitions, or Parquet row groups if the table is unpartitioned.
    """
    today_expr = f"DATE '{today}'" if today else "CAST(now() AS DATE)"

    def build_side_query(side: str, comparison: str) -> str:
        table = f"migration_{side}"
        date_expr = (
            "`date`"
            if source.is_partitioned(table)
            else "CAST(submission_timestamp AS DATE)"
        )
        return (
            f"SELECT {date_expr} AS `date`, {', '.join(MIGRATION_PING_SCHEMA.names)} "
            f"FROM {parquet_table_ref(source.path(table))} WHERE {date_expr} {comparison} {today_expr}"
        )

    query = f"{build_side_query(STABLE, '<')} UNION ALL {build_side_query(LIVE, '=')}"
    with resolving_in_utc(source.spark):
        replace_views(source.spark, database, {f"{database}.unified_pings": query})
