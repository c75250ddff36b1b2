"""Readers for the ping tables.

There are three kinds of ping: ``migration`` (one per migration run), ``baseline`` (one per launch
of the new app) and ``core`` (one per launch of an older app). Each kind has two tables: a
``stable`` table with the history and a ``live`` table with the last few days.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pingtally.dates import DAY, DateRange
from pingtally.functions.time import date_within, resolving_in_utc, time_within
from pingtally.operators.activity import build_client_activity
from pingtally.operators.reasons import build_reason_lookup
from pingtally.sinks.files import Folder
from pingtally.sources.schemas import (
    TABLE_SCHEMAS,
    find_schema_mismatches,
    prune_schema,
)

PING_KINDS = ("migration", "baseline", "core")
STABLE, LIVE = "stable", "live"
FILE_LISTING_SCHEMA = "path string, length long, modified long"


class SchemaMismatchError(ValueError):
    """Raised when a stored table does not match its declared schema."""


@dataclass(frozen=True)
class LegacyApp:
    """Identifies core pings from the app that users are migrating from.

    Unless one is passed explicitly, ``PingSource`` builds it from the session settings
    ``spark.pingtally.legacyApp.name``, ``.os`` and ``.channel``.
    """

    name: str = "Legacy"
    os: str = "Android"
    channel: str = "beta"

    @classmethod
    def configured(cls, spark: SparkSession) -> LegacyApp:
        return cls(
            *(spark.conf.get(key, default) for key, default in cls().settings().items())
        )

    def settings(self) -> dict[str, str]:
        return {
            f"spark.pingtally.legacyApp.{key}": value
            for key, value in asdict(self).items()
        }

    def sent(self) -> Column:
        return (
            (F.col("normalized_app_name") == self.name)
            & (F.col("normalized_os") == self.os)
            & (F.col("metadata.uri.app_update_channel") == self.channel)
        )


@dataclass(frozen=True)
class PingSource:
    """Reads the input tables in ``folder``, each a file or directory named ``<name>.parquet``.

    ``files_per_batch`` limits the number of files a stream processes per trigger.
    """

    spark: SparkSession
    folder: str
    legacy_app: LegacyApp | None = None
    files_per_batch: int | None = None

    def table(
        self, name: str, date_ranges: Sequence[DateRange] | None = None
    ) -> DataFrame:
        """Read a table with its declared schema, optionally filtered by submission date.

        The filter is pushed down to the Parquet scan as a timestamp range. If the table is
        partitioned by ``date``, partitions outside ``date_ranges`` are pruned.
        """
        return self._stored(name, date_ranges).select(*TABLE_SCHEMAS[name].names)

    def is_partitioned(self, name: str) -> bool:
        return "date" in self._stored(name).columns

    def files(self, name: str) -> DataFrame:
        """List a table's files as ``FILE_LISTING_SCHEMA`` rows, without opening them."""
        files_df = self.spark.read.load(
            self.path(name), "binaryFile", recursiveFileLookup=True
        )
        return files_df.select(
            "path", "length", F.unix_millis("modificationTime").alias("modified")
        )

    def pings(
        self,
        kind: str,
        table_type: str = STABLE,
        date_ranges: Sequence[DateRange] | None = None,
    ) -> DataFrame:
        """Read the stable or live table for one kind of ping."""
        return self.table(f"{kind}_{table_type}", date_ranges)

    def legacy_pings(self, table_type: str = STABLE) -> DataFrame:
        """Read the core pings sent by the legacy app."""
        return self.of_legacy_app(self.pings("core", table_type))

    def of_legacy_app(self, core_df: DataFrame) -> DataFrame:
        return core_df.filter(
            (self.legacy_app or LegacyApp.configured(self.spark)).sent()
        )

    def unified(self, today: date, start: date | None = None) -> DataFrame:
        """Union today's live migration pings with earlier stable ones, adding a ``date`` column.

        A filter on ``date`` prunes partitions, or row groups if the table is unpartitioned.
        """

        def read_with_date(name: str, date_range: DateRange) -> DataFrame:
            df = self._stored(name, [date_range])
            date_col = F.col(
                "date" if "date" in df.columns else "submission_timestamp"
            ).cast("date")
            with resolving_in_utc(self.spark):
                return df.select(date_col.alias("date"), *TABLE_SCHEMAS[name].names)

        stable_df = read_with_date(f"migration_{STABLE}", DateRange(start, today - DAY))
        return stable_df.unionByName(
            read_with_date(f"migration_{LIVE}", DateRange.day(today))
        )

    def activity(self, date_ranges: Sequence[DateRange] | None = None) -> DataFrame:
        """Return all stable migration, baseline and legacy pings with a non-null client ID."""
        migration_df, baseline_df, core_df = (
            self.pings(kind, STABLE, date_ranges) for kind in PING_KINDS
        )
        activity_df = build_client_activity(
            migration_df, baseline_df, self.of_legacy_app(core_df)
        )
        return activity_df.filter(F.col("client_id").isNotNull())

    @cached_property
    def reasons(self) -> DataFrame:
        """The lookup table that maps reason codes to labels."""
        return build_reason_lookup(self.table("reason_codes"))

    def stream(self, name: str, *fields: str) -> DataFrame:
        """Read a table as a file stream, optionally pruning its schema to ``fields``."""
        if not Folder(self.spark, self.path(name)).exists():
            raise FileNotFoundError(self.path(name))
        schema = TABLE_SCHEMAS[name]
        reader = self.spark.readStream.schema(
            prune_schema(schema, fields or schema.names)
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # By default the file source skips files more than a week older than the newest one.
        reader = reader.options(recursiveFileLookup=True, maxFileAge="36500d")
        # It also rejects a path to a single file, but accepts a glob that matches it.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    def check_schema(self, name: str) -> None:
        """Raise on a schema mismatch, since missing fields would silently be read as nulls."""
        actual_schema = self.spark.read.parquet(self.path(name)).schema
        if mismatches := list(
            find_schema_mismatches(TABLE_SCHEMAS[name], actual_schema)
        ):
            raise SchemaMismatchError(f"{name}: {'; '.join(mismatches)}")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _stored(
        self, name: str, date_ranges: Sequence[DateRange] | None = None
    ) -> DataFrame:
        """Like ``table``, but include any partition columns."""
        df = self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))
        if date_ranges is not None:
            df = df.filter(time_within("submission_timestamp", date_ranges))
            if "date" in df.columns:
                df = df.filter(date_within("date", date_ranges))
        return df
