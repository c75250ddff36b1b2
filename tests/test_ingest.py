"""Tests for decoding uploads, promoting live pings and quarantining invalid pings."""

import json
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pingtally.dates import TODAY
from pingtally.functions.strict_json import is_json_object
from pingtally.ingest import queries
from pingtally.ingest.long_table import component_rows
from pingtally.ingest.ping_table import PingTable
from pingtally.ingest.uploads import UploadTables, decode
from pingtally.quality.rules import quarantine_violations
from pingtally.sinks.files import Folder
from pingtally.sources.pings import PingSource
from pingtally.sources.schemas import FLAG_METRIC, METRICS_SCHEMA, MIGRATION_PING_SCHEMA
from tests.support.failures import stopping
from tests.support.results import to_records, rows, run_sql
from tests.support.tables import (
    add_file,
    at,
    get_data_file_mtimes,
    day,
    make_migration_ping,
    make_upload,
)
from tests.support.uploads import (
    parse_body,
    get_durations,
    classify_upload,
    get_metric_values,
)


def read_uploads(folder: str) -> list[dict]:
    return to_records(
        run_sql("SELECT * FROM migration_uploads ORDER BY upload_id", folder)
    )


def test_upload_status_and_values_match_reference_parser(spark, folder):
    uploads = read_uploads(folder)
    results = rows(queries.ingest_uploads(spark, folder))
    assert len({classify_upload(upload) for upload in uploads}) == 4
    for upload, result in zip(uploads, results, strict=True):
        expected_values = (None, None, None)
        if classify_upload(upload) == "accepted":
            body = parse_body(upload)
            expected_values = (
                (body.get("client_info") or {}).get("client_id"),
                sum(get_metric_values(body, "boolean", FLAG_METRIC)),
                max(get_durations(body), default=None),
            )
        assert result == (
            upload["upload_id"],
            classify_upload(upload),
            *expected_values,
        ), upload["body"]


def test_metric_drift_matches_reference_parser(spark, folder):
    known_metrics = {
        (group.name, name) for group in METRICS_SCHEMA for name in group.dataType.names
    }
    timestamps = defaultdict(list)
    for upload in read_uploads(folder):
        for group, metrics in ((parse_body(upload) or {}).get("metrics") or {}).items():
            for name in metrics if isinstance(metrics, dict) else ():
                timestamps[group, name].append(upload["submission_timestamp"])
    expected = [
        (*key, len(ts), min(ts), max(ts))
        for key, ts in timestamps.items()
        if key not in known_metrics
    ]
    assert expected
    assert rows(queries.upload_metric_drift(spark, folder)) == sorted(expected)


def test_json_validation_matches_strict_parser_on_fuzzed_input(spark):
    # Fuzz the validator by randomly corrupting a synthetic body.
    rng = random.Random(5)
    valid_json = '{"a": [1.5e3, -0, {"b": "c\\"}é"}], "d": {}, "e": null}'
    texts = []
    for _ in range(3000):
        text = rng.choice([valid_json, valid_json, "{}", '{"a":1}'])
        for _ in range(rng.randrange(1, 4)):
            position = rng.randrange(len(text) + 1)
            token = rng.choice([*"{}[]\",:\\ \n\t01e.-'", "", "", "{}"])
            text = text[:position] + token + text[position + rng.randrange(2) :]
        texts.append(text)
    df = spark.createDataFrame([(text,) for text in texts], "body string")
    is_object = dict(rows(df.select("body", is_json_object("body"))))
    assert is_object == {text: parse_body({"body": text}) is not None for text in texts}
    assert 100 < sum(is_object.values()) < len(is_object) - 100


def test_json_round_trip_preserves_all_ping_fields(spark, awkward, output):
    pings_df = PingSource(spark, awkward).pings("migration")
    body = F.to_json(
        F.struct("client_info", "ping_info", "metrics"), {"timeZone": "UTC"}
    )
    uploads_df = pings_df.withColumns(
        {"upload_id": F.monotonically_increasing_id(), "body": body}
    )
    tables = UploadTables(spark, output)
    tables.ingest(uploads_df)
    ingested_df = tables.pings.read().select(*MIGRATION_PING_SCHEMA.names)
    assert sorted(to_records(ingested_df), key=repr) == sorted(
        to_records(pings_df), key=repr
    )


def test_device_time_defaults_to_utc_and_invalid_value_does_not_reject_ping(
    make_source,
):
    end_times = [
        "2020-02-09T10:00",
        "2020-02-09T10:00:00Z",
        "2020-02-09T11:00+01:00",
        "soon",
    ]
    uploads = [
        make_upload(json.dumps({"ping_info": {"end_time": text}})) for text in end_times
    ]
    decoded_df = decode(
        make_source(migration_uploads=uploads).table("migration_uploads")
    )
    expected = [None, *[at("02-09 10:00")] * 3]
    assert rows(decoded_df.select("status", "ping_info.end_time")) == [
        ("accepted", t) for t in expected
    ]


def test_ingest_is_idempotent_and_incremental(spark, make_source, output):
    # The malformed bodies are synthetic test data.
    source = make_source(
        migration_uploads=[make_upload("{}", "02-08"), make_upload("{", "02-09")]
    )
    tables = UploadTables(spark, output)
    tables.ingest(source.table("migration_uploads"))
    mtimes_before = get_data_file_mtimes(output)
    tables.ingest(source.table("migration_uploads"))
    assert get_data_file_mtimes(output) == mtimes_before

    add_file(
        source.folder,
        "migration_uploads",
        [make_upload("{}", "02-09"), make_upload("[]", "02-10")],
    )
    tables.ingest(source.table("migration_uploads"))
    assert rows(tables.pings.read(), "date") == [(day("02-08"),), (day("02-09"),)]
    quarantined = rows(tables.quarantine.read(), "body", "status")
    assert quarantined == [("[]", "malformed"), ("{", "malformed")]


def test_promotion_adds_missing_documents_once_despite_interruption(
    spark, make_source, output
):
    stable = [make_migration_ping("a", "02-07", document="held")] * 2
    live = [
        make_migration_ping("a", f"02-08 {hour}:00", document="held")
        for hour in (11, 10, 10)
    ]
    source = make_source(
        migration_stable=stable,
        migration_live=[*stable, *live, make_migration_ping("a", "02-09")],
    )
    table = PingTable(spark, output)
    with stopping(Folder, "touch"):
        table.start_from(source.pings("migration"))
    table.start_from(source.pings("migration"))
    mtimes_before = get_data_file_mtimes(output)

    assert table.promote(source, TODAY) == [day("02-08")]
    table.start_from(source.pings("migration"))
    assert table.promote(source, TODAY) == []
    assert mtimes_before.items() < get_data_file_mtimes(output).items()
    expected = [(at("02-07"),), (at("02-07"),), (at("02-08 10:00"),)]
    assert rows(table.read(), "submission_timestamp") == expected


@pytest.mark.parametrize("chosen", [["search", "fxa"], ["logins"]])
def test_long_table_contains_selected_components(make_source, chosen):
    ping = make_migration_ping(
        "a", "02-01", fxa=False, history=True, durations={"search": 0, "logins": 1}
    )
    long_df = component_rows(
        make_source(migration_stable=[ping]).pings("migration"), chosen
    )
    assert rows(long_df, "component") == [(name,) for name in sorted(chosen)]


def test_quarantines_invalid_pings_with_violated_rules(spark, make_source, output):
    source = make_source(
        migration_stable=[
            make_migration_ping("clean", "02-01", fxa=True, failure_codes={"fxa": 1}),
            make_migration_ping("", "02-01", document="a", fxa=True, search=True),
            make_migration_ping(
                "b", "02-01", document="b", versions=[("fxa", "1"), ("fxa", None)]
            ),
        ]
    )
    quarantine_violations(source.unified(TODAY), output)
    quarantine_df = spark.read.parquet(output)
    assert set(MIGRATION_PING_SCHEMA.names) < set(quarantine_df.columns)
    assert rows(quarantine_df.select("document_id", "broken_rules")) == [
        ("a", ["no_client", "failure_without_code"]),
        ("b", ["no_flags", "repeated_version_key"]),
    ]


def test_handles_bodies_exceeding_default_parser_limits(spark, make_source):
    # Synthetic bodies with oversized numbers, deep nesting and long keys.
    huge_number = "9" * 1200
    nested_array = "[" * 1100 + "]" * 1100
    long_key = "k" * 60_000
    drift_template = '"metrics": {"counter": {"novel": %s}}'
    huge_code = f'1, "migration_fxa_failure_reason": {huge_number}'
    expected_statuses = {
        f"{{{drift_template % huge_code}}}": "wrong_type",
        f'{{"other": {huge_number}, {drift_template % huge_number}}}': "accepted",
        f'{{"other": {nested_array}, {drift_template % nested_array}}}': "accepted",
        f'{{"a": "\\"", "{long_key}": "{long_key}", {drift_template % 1}}}': "accepted",
        f'{{"_seal": 1, "_rejected": 2, {drift_template % 1}}}': "accepted",
        f'{{"{long_key}\\x": 1, {drift_template % 1}}}': "malformed",
        "[" * 200_000 + "}": "malformed",
    }
    folder = make_source(
        migration_uploads=[make_upload(body) for body in expected_statuses]
    ).folder
    actual = rows(queries.ingest_uploads(spark, folder), "upload_id", "status")
    assert [status for _, status in actual] == list(expected_statuses.values())
    assert rows(
        queries.upload_metric_drift(spark, folder), "metric_name", "uploads"
    ) == [("novel", 5)]
