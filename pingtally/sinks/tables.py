"""Three write strategies for plain Parquet tables.

Concurrent jobs must not write to the same snapshot table or the same partition.

``SnapshotTable``   full overwrite:     ``v00000007/part-*.parquet``
``DatedTable``      overwrite by date:  ``date=2020-02-08/part-*.parquet``
``LandingTable``    append-only:        ``date=2020-02-08/batch=12/part-*.parquet``
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from pingtally.dates import merge_into_ranges
from pingtally.functions.time import date_within
from pingtally.operators.documents import collect_distinct_dates, find_missing_rows
from pingtally.sinks.files import Folder
from pingtally.sinks.versions import TableVersions
from pingtally.sources.schemas import extend_schema

_LOADED_BY_PREFIX = "_LOADED_BY_"


class ParquetTable:
    """A Parquet directory with an explicit schema. Reads as empty until the first write."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def read(self) -> DataFrame:
        return self._scan(self.folder.path) if self.folder.exists() else self._scan()

    def _scan(self, *paths: str, **options: str) -> DataFrame:
        if not paths:
            empty_df = self.spark.range(0).select(
                F.lit(None).cast(self.schema).alias("row")
            )
            return empty_df.select("row.*").limit(0)
        reader = self.spark.read.schema(self.schema).options(**options)
        return reader.parquet(*paths).select(*self.schema.names)


class SnapshotTable(ParquetTable):
    """A versioned table where each new snapshot becomes visible only once it is fully written."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        super().__init__(spark, path, schema)
        self.versions = TableVersions(self.folder)

    def read(self) -> DataFrame:
        return ParquetTable(self.spark, self.versions.current(), self.schema).read()

    def replace(self, df: DataFrame, **metadata) -> None:
        """Overwrite the table with ``df``, committing the rows and ``metadata`` atomically."""
        with self.versions.replacement(**metadata) as path:
            self.write(df, path)

    def write(self, df: DataFrame, path: str) -> None:
        """Write ``df`` to the directory of an uncommitted version."""
        df.select(*self.schema.names).write.mode("append").parquet(path)


class _DatePartitionedTable(ParquetTable):
    def dates(self) -> list[date]:
        """Return the dates that have a partition directory."""
        return [_parse_partition_date(name) for name in self.folder.find("date=*")]

    def read(self, dates: Iterable[date] | None = None) -> DataFrame:
        """Read the whole table, or only ``dates`` without listing files in other partitions."""
        if dates is None:
            return super().read()
        selected_dates = sorted(set(dates).intersection(self.dates()))
        paths = (self.folder.join(f"date={day}") for day in selected_dates)
        return self._scan(*paths, basePath=self.folder.path)


class DatedTable(_DatePartitionedTable):
    """A table partitioned by ``date`` that tracks which dates are fully loaded and by which job.

    A marker file is written to each partition after its data and is removed when the partition is
    overwritten. A date with no rows has only the marker; an interrupted load leaves no marker.
    """

    def replace_dates(self, df: DataFrame, dates: Sequence[date]) -> None:
        """Overwrite the partitions for ``dates`` with ``df``, leaving all others unchanged."""
        if not dates:
            return
        existing_dates = set(dates).intersection(self.dates())
        old_files = [
            name
            for day in existing_dates
            for name in self.folder.find(f"date={day}/*")[:1]
        ]
        df = df.filter(date_within("date", merge_into_ranges(dates))).select(
            *self.schema.names
        )
        if len(dates) > 1:
            # Rebalance to write small partitions as one file and split large ones across tasks.
            df = df.hint("rebalance", "date")
        overwrite_partitions(df, self.folder.path, "date")

        # Dynamic partition overwrite skips partitions with no new rows, so clear those explicitly.
        for name in filter(self.folder.has, old_files):
            stale_partition = self.folder.join(f"date={_parse_partition_date(name)}")
            self._scan().drop("date").write.mode("overwrite").parquet(stale_partition)

    def mark(self, loads: Mapping[date, str]) -> None:
        """Mark each date as fully loaded by the corresponding job."""
        self.folder.touch(
            *(f"date={day}/{_LOADED_BY_PREFIX}{job}" for day, job in loads.items())
        )

    def loads(self) -> dict[date, str]:
        """Map each fully loaded date to the name of the job that loaded it."""
        markers = self.folder.find(f"date=*/{_LOADED_BY_PREFIX}*")
        return {
            _parse_partition_date(marker): marker.rpartition(_LOADED_BY_PREFIX)[2]
            for marker in markers
        }

    def loaded_by(self, job_prefix: str) -> list[date]:
        return [day for day, job in self.loads().items() if job.startswith(job_prefix)]


class LandingTable(_DatePartitionedTable):
    """An append-only table partitioned by ``date`` and ``batch``.

    Rows are written without a shuffle. Pings arrive roughly in time order, so each task writes to
    only a few date partitions.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        super().__init__(spark, path, schema)
        self.schema = extend_schema(self.schema, batch=StringType())

    def write_batch(self, df: DataFrame, batch_id: str | int) -> list[date]:
        """Write a batch idempotently and return the dates it contains."""
        batch_df = df.withColumn("batch", F.lit(str(batch_id))).select(
            *self.schema.names
        )
        overwrite_partitions(batch_df, self.folder.path, "date", "batch")
        return [
            _parse_partition_date(name)
            for name in self.folder.find(f"date=*/batch={batch_id}")
        ]

    def batches(self) -> list[tuple[date, str]]:
        """Return a ``(date, batch)`` pair for each partition."""
        names = self.folder.find("date=*/batch=*")
        return [
            (_parse_partition_date(name), name.partition("batch=")[2]) for name in names
        ]

    def add_missing(
        self, df: DataFrame, key_cols: Sequence[str], job: str
    ) -> list[date]:
        """Insert the earliest row for each key not yet in the table and return the affected dates.

        ``key_cols`` must include ``date``, since only the dates in ``df`` are checked. Existing
        rows are never rewritten, and a retry after an interruption inserts only the rows that are
        still missing. The batch name is prefixed with ``job``.
        """
        existing_df = self.read(collect_distinct_dates(df) if self.dates() else [])
        return self.write_batch(
            find_missing_rows(df, existing_df, key_cols), generate_batch_name(job)
        )


def write_new_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a one-off table to a path that must not already exist, and read it back."""
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def overwrite_partitions(df: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite only the partitions present in ``df``, after all new rows have been written."""
    writer = df.write.partitionBy(*partition_by).option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.mode("overwrite").parquet(path)


def generate_batch_name(job: str) -> str:
    """Return a unique batch name prefixed with ``job``."""
    return f"{job}-{uuid.uuid4().hex}"


def _parse_partition_date(path: str) -> date:
    return date.fromisoformat(path.partition("date=")[2].partition("/")[0])
