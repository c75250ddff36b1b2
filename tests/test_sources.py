"""Test reading the input tables."""

import pytest
from pyspark.sql import functions as F

from pingtally.dates import TODAY, DateRange
from pingtally.functions.time import submission_date
from pingtally.operators.reasons import build_reason_lookup, with_label
from pingtally.reports.queries import unified_pings
from pingtally.sources.pings import LegacyApp, PingSource, SchemaMismatchError
from pingtally.sources.schemas import MIGRATION_PING_SCHEMA
from pingtally.streaming.landing import PingDeduplication
from tests.support.results import rows
from tests.support.tables import (
    make_core_ping,
    get_data_file_mtimes,
    day,
    make_migration_ping,
)


def test_unified_view_reads_each_date_from_one_table_and_keeps_all_columns(
    spark, make_source
):
    timestamps = ["01-01", "02-08 23:59:59.999999", "02-09 00:00", "02-10 00:00"]
    source = make_source(
        migration_stable=[make_migration_ping("stable", ts) for ts in timestamps],
        migration_live=[make_migration_ping("live", ts) for ts in timestamps] * 2,
    )
    expected = [
        (day("01-01"), "stable"),
        (day("02-08"), "stable"),
        (TODAY, "live"),
        (TODAY, "live"),
    ]
    assert rows(unified_pings(spark, source.folder), "date", "client_id") == expected
    assert spark.table("unified_pings").columns == [
        "date",
        *MIGRATION_PING_SCHEMA.names,
    ]


def test_date_partitioned_table_supports_streaming_and_pruning(
    spark, make_source, tmp_path
):
    source = make_source(
        migration_live=[
            make_migration_ping("a", "02-08"),
            make_migration_ping("b", "02-09"),
        ]
    )
    table_path = tmp_path / "dated" / "migration_live.parquet"
    dated_df = source.table("migration_live").select(submission_date(), "*")
    dated_df.write.partitionBy("date").parquet(str(table_path))
    source = PingSource(spark, str(table_path.parent))
    assert PingDeduplication(source, str(tmp_path / "job")).drain().read().count() == 2

    for path in get_data_file_mtimes(table_path / "date=2020-02-08"):
        # Deliberately corrupt the file so the read fails unless its partition is pruned.
        path.write_text("no Parquet")
    today_df = source.table("migration_live", [DateRange.day(TODAY)])
    assert today_df.columns == MIGRATION_PING_SCHEMA.names
    assert rows(today_df.select("client_info.client_id")) == [("b",)]


def test_stream_supports_nested_schema_pruning(make_source):
    stream_df = make_source().stream(
        "core_live", "metadata.uri.app_version", "client_id"
    )
    metadata_type = "struct<uri:struct<app_version:string>>"
    assert stream_df.dtypes == [("client_id", "string"), ("metadata", metadata_type)]


def test_missing_table_raises_for_batch_and_streaming_reads(spark, tmp_path):
    source = PingSource(spark, str(tmp_path))
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        source.table("migration_live")
    with pytest.raises(FileNotFoundError):
        source.stream("migration_live")


def test_schema_check_reports_missing_fields_and_type_mismatches(
    spark, make_source, tmp_path
):
    source = make_source(migration_live=[make_migration_ping("a", "02-09")])
    source.check_schema("migration_live")
    schema_changes = {
        "client_info": F.col("client_info").dropFields("app_build"),
        "ping_info": F.col("ping_info").withField("seq", F.lit("first")),
        "extra": F.lit(1),
    }
    modified_df = source.table("migration_live").withColumns(schema_changes)
    modified_df.write.parquet(str(tmp_path / "migration_live.parquet"))
    expected = "client_info.app_build is missing; ping_info.seq is string, not bigint$"
    with pytest.raises(SchemaMismatchError, match=expected):
        PingSource(spark, str(tmp_path)).check_schema("migration_live")


def test_legacy_app_filter_is_exact_and_configurable(spark, make_source):
    source = make_source(
        core_stable=[
            make_core_ping("a", "02-01"),
            make_core_ping("b", "02-01", app="legacy"),
            make_core_ping("c", "02-01", channel="beta "),
            make_core_ping("d", "02-01", app="Lite", channel="release"),
        ]
    )
    lite_source = PingSource(spark, source.folder, LegacyApp("Lite", channel="release"))
    assert rows(source.legacy_pings(), "client_id") == [("a",)]
    assert rows(lite_source.legacy_pings(), "client_id") == [("d",)]


@pytest.mark.parametrize("max_broadcast", [100, 2])
def test_label_lookup_does_not_duplicate_rows_at_any_broadcast_threshold(
    spark, max_broadcast
):
    reason_codes = [("B", "failure", 1), ("A", "failure", 1), ("C", "success", 2)]
    codes_df = spark.createDataFrame(
        reason_codes, "label string, kind string, code bigint"
    )
    input_df = spark.createDataFrame([(1,), (2,), (-1,), (None,)], "reason bigint")
    labelled_df = with_label(
        input_df, build_reason_lookup(codes_df, max_broadcast), "reason", "failure"
    )
    assert rows(labelled_df) == [(None,), ("-1",), ("2",), ("A",)]
