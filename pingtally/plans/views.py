"""Report views that are published once and then kept in sync with the report's tables."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pingtally.plans.catalog import Report
from pingtally.plans.storage import TableSlice
from pingtally.sinks.files import Folder
from pingtally.sources.pings import LIVE, STABLE

_PUBLISHED_IN_PREFIX = "_PUBLISHED_IN_"
_VIEW_FOLDER_KEY_PREFIX = "spark.pingtally.viewFolder."


class ReportViews:
    """Manage the ``<report>`` view and any per-component ``<report>_<component>`` views.

    View definitions reference specific folders and dates, so every job must refresh them. Marker
    files in the report's folder record the catalog databases it is published in, and the session
    config maps each temporary view to its folder, so later jobs on that folder can find the views.
    """

    def __init__(
        self,
        spark: SparkSession,
        report: Report,
        folder: Folder,
        get_slices: Callable[[], list[TableSlice]],
    ):
        self.spark = spark
        self.report = report
        self.folder = folder
        self.pieces = get_slices
        self.components = report.parts if report.per_component else ()

    def rows(self) -> DataFrame:
        slice_dfs = (
            table_slice.read().withColumn("side", F.lit(table_slice.side))
            for table_slice in self.pieces()
        )
        return reduce(DataFrame.unionByName, slice_dfs)

    def publish(self, component: str | None = None) -> DataFrame:
        """Create or replace a temporary view in this session and return it as a DataFrame."""
        view_name, df = self._name(component), self.rows()
        df = df.filter(F.col("component") == component) if component else df
        df.createOrReplaceTempView(view_name)
        self.spark.conf.set(_VIEW_FOLDER_KEY_PREFIX + view_name, self.folder.path)
        return self.spark.table(view_name)

    def register(self, database: str) -> None:
        """Register all views in the catalog, plus ``<report>_stable`` and ``<report>_live``."""
        base_view = f"{database}.{self.report.name}"
        views = {base_view: " UNION ALL ".join(map(_build_slice_query, self.pieces()))}
        for side in (STABLE, LIVE):
            views[f"{base_view}_{side}"] = (
                f"SELECT * EXCEPT (side) FROM {base_view} WHERE side = '{side}'"
            )
        for component in self.components:
            views[f"{base_view}_{component}"] = (
                f"SELECT * FROM {base_view} WHERE component = '{component}'"
            )
        replace_views(self.spark, database, views)
        self.folder.touch(_PUBLISHED_IN_PREFIX + database)

    @contextmanager
    def following(self) -> Iterator[None]:
        """Refresh all published views when the block exits, even if it raises."""
        try:
            yield
        finally:
            for component in (None, *self.components):
                view_folder = self.spark.conf.get(
                    _VIEW_FOLDER_KEY_PREFIX + self._name(component), None
                )
                if view_folder == self.folder.path:
                    self.publish(component)
            for marker in self.folder.find(f"{_PUBLISHED_IN_PREFIX}*"):
                self.register(marker.removeprefix(_PUBLISHED_IN_PREFIX))

    def _name(self, component: str | None) -> str:
        return f"{self.report.name}_{component}" if component else self.report.name


def replace_views(spark: SparkSession, database: str, views: Mapping[str, str]) -> None:
    if not re.fullmatch(r"\w+(\.\w+)?", database, re.ASCII):
        raise ValueError(f"{database!r} is not a database name")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for view, query in views.items():
        spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query}")


def parquet_table_ref(path: str) -> str:
    return f"parquet.`{path.replace('`', '``')}`"


def _build_slice_query(piece: TableSlice) -> str:
    """Build the SQL for a table slice. A table with no files yields an empty, typed result."""
    df = piece.table.read()
    typed_nulls = ", ".join(
        f"CAST(NULL AS {data_type}) AS `{name}`" for name, data_type in df.dtypes
    )
    table = (
        parquet_table_ref(piece.table.folder.path)
        if df.inputFiles()
        else f"(SELECT {typed_nulls} LIMIT 0)"
    )
    columns = ", ".join(f"`{name}`" for name in df.columns)
    return (
        f"SELECT {columns}, '{piece.side}' AS side FROM {table} WHERE {piece.condition}"
    )
