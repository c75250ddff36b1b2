"""Decode raw JSON uploads into migration pings and quarantine invalid uploads."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, VariantType

from pingtally.dates import merge_into_ranges
from pingtally.functions import strict_json
from pingtally.functions.time import submission_date, time_within
from pingtally.operators.documents import collect_distinct_dates
from pingtally.sinks.tables import (
    LandingTable,
    generate_batch_name,
    overwrite_partitions,
)
from pingtally.sources.schemas import (
    METRICS_SCHEMA,
    MIGRATION_PING_SCHEMA,
    UPLOAD_SCHEMA,
    extend_schema,
    build_struct,
)

ACCEPTED = "accepted"

# Read the device timestamp as a string so that an invalid value does not reject the whole ping.
_BODY_SCHEMA = build_struct(
    client_info=MIGRATION_PING_SCHEMA["client_info"].dataType,
    ping_info=build_struct(seq=LongType(), end_time=StringType()),
    metrics=METRICS_SCHEMA,
)

# Spark builds variants recursively, so much deeper nesting would overflow the task's stack.
_MAX_VARIANT_DEPTH = 2_500


def decode(uploads: DataFrame) -> DataFrame:
    """Parse each upload's body into ping fields, and add ``date`` and ``status`` columns.

    The status is the first of these that applies: 'no_document_id'; 'malformed' (the body is not
    exactly one JSON object); 'wrong_type' (a field does not match its schema type, such as a
    quoted boolean or a code exceeding 64 bits); 'accepted'. Fields outside the schema are ignored.
    Only rejected bodies are parsed a second time, to classify the failure.
    """
    status = (
        F.when(F.isnull("document_id") | (F.col("document_id") == ""), "no_document_id")
        .when(strict_json.matches_schema("body", F.col("ping")), ACCEPTED)
        .when(strict_json.is_json_object("body"), "wrong_type")
        .otherwise("malformed")
    )
    end_time = _parse_utc_timestamp(F.col("ping.ping_info.end_time"))
    return uploads.withColumn("ping", strict_json.parse("body", _BODY_SCHEMA)).select(
        *UPLOAD_SCHEMA.names,
        submission_date(),
        status.alias("status"),
        "ping.client_info",
        F.col("ping.ping_info").withField("end_time", end_time).alias("ping_info"),
        "ping.metrics",
    )


def repartition_if_needed(uploads: DataFrame) -> DataFrame:
    """Repartition uploads if the current partition count would leave most cores idle.

    Parsing a body is far more expensive than shuffling it, and a batch can be a single file.
    """
    parallelism = uploads.sparkSession.sparkContext.defaultParallelism
    needs_repartition = uploads.rdd.getNumPartitions() < parallelism / 2
    return (
        uploads.repartition(parallelism, "upload_id") if needs_repartition else uploads
    )


def _parse_utc_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no time zone. Return null if invalid."""
    # Devices may omit the seconds, but Spark requires them before a time zone.
    text = F.regexp_replace(text, r"(T\d\d:\d\d)(?![:\d])", "$1:00")
    return F.coalesce(
        F.concat(text, F.lit("Z")).try_cast("timestamp"), text.try_cast("timestamp")
    )


class UploadTables:
    """Output tables: ``pings`` for parsed uploads, ``quarantine`` for rejected bodies and statuses.

    The tables are sibling partitions of one folder, so a single job can write both.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        ping_schema = extend_schema(
            MIGRATION_PING_SCHEMA, upload_id=LongType(), date=DateType()
        )
        quarantine_schema = extend_schema(
            UPLOAD_SCHEMA, status=StringType(), date=DateType()
        )
        self.pings = LandingTable(spark, f"{folder}/table=pings", ping_schema)
        self.quarantine = LandingTable(
            spark, f"{folder}/table=quarantine", quarantine_schema
        )

    def ingest(self, uploads: DataFrame) -> None:
        """Write only the uploads that are not in either table, so reruns are idempotent.

        IDs are compared first, so bodies are read only for dates with new uploads.
        """
        incoming = uploads.select("upload_id", submission_date())
        uploads = repartition_if_needed(uploads)
        if self.pings.dates() or self.quarantine.dates():
            existing_ids = self.read(collect_distinct_dates(incoming)).select(
                "upload_id"
            )
            pending_ranges = merge_into_ranges(
                collect_distinct_dates(
                    incoming.join(existing_ids, "upload_id", "left_anti")
                )
            )
            uploads = uploads.filter(
                time_within("submission_timestamp", pending_ranges)
            )
            uploads = uploads.join(existing_ids, "upload_id", "left_anti")
        self.write_batch(uploads, generate_batch_name("ingest"))

    def write_batch(self, uploads: DataFrame, batch_id: str | int) -> None:
        """Decode a batch and route its rows to the two tables. Rewriting a batch is idempotent."""
        is_accepted = F.col("status") == ACCEPTED
        routed = decode(uploads).withColumns(
            {
                "body": F.when(~is_accepted, F.col("body")),
                "table": F.when(is_accepted, "pings").otherwise("quarantine"),
                "batch": F.lit(str(batch_id)),
            }
        )
        overwrite_partitions(routed, self.folder, "table", "date", "batch")

    def read(self, dates: Sequence[date] | None = None) -> DataFrame:
        """Return the union of both tables with each row's ``status``. Missing columns are null."""
        accepted = self.pings.read(dates).withColumn("status", F.lit(ACCEPTED))
        return accepted.unionByName(
            self.quarantine.read(dates), allowMissingColumns=True
        )


def find_unknown_metrics(uploads: DataFrame) -> DataFrame:
    """Report upload counts and first/last seen times for metrics missing from the ping schema.

    Only well-formed uploads are counted. Known metrics are filtered out before aggregating, so the
    shuffle scales with the amount of schema drift rather than with total upload volume.
    """
    parsed = strict_json.parse(
        "body", build_struct(metrics=VariantType()), _MAX_VARIANT_DEPTH
    )
    groups = F.when(
        strict_json.matches_schema("body", F.col("parsed")),
        _json_object_members("parsed.metrics"),
    )
    known_metrics = F.create_map(
        *(
            F.lit(part)
            for group in METRICS_SCHEMA
            for part in (group.name, group.dataType.names)
        )
    )
    known_in_group = F.coalesce(
        F.try_element_at(known_metrics, F.col("metric_group")), F.array()
    )
    unknown_metrics = F.array_except(
        F.map_keys(_json_object_members("group")), known_in_group
    )
    return (
        repartition_if_needed(uploads)
        .withColumn("parsed", parsed)
        .select(
            "submission_timestamp", F.explode(groups).alias("metric_group", "group")
        )
        .withColumn("metric_name", F.explode(unknown_metrics))
        .groupBy("metric_group", "metric_name")
        .agg(
            F.count("*").alias("uploads"),
            F.min("submission_timestamp").alias("first_seen"),
            F.max("submission_timestamp").alias("last_seen"),
        )
    )


def _json_object_members(column: str) -> Column:
    """Convert a variant column to a map, or null if the value is not a JSON object."""
    return F.try_variant_get(column, "$", "map<string, variant>")
