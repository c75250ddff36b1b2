"""Check that report maintenance jobs are idempotent and recover from interruptions."""

from datetime import timedelta, timezone

import pyarrow.parquet as pq
import pytest

from pingtally.dates import DAY, HISTORY_START, TODAY, DateRange, current_date, midnight
from pingtally.estimates.active_clients import backfill_daily_sketches
from pingtally.ingest.ping_table import PingTable
from pingtally.plans import catalog
from pingtally.plans.client_status import ClientStatusTable
from pingtally.plans.deployment import deploy, summarize_deployment
from pingtally.plans.materialize import BACKFILL, CATCH_UP, DAILY_LOAD, ReportTables
from pingtally.plans.metastore import register, register_unified_pings_view
from pingtally.plans.restatement import restate
from pingtally.quality.queries import collection_outages
from pingtally.reports.grain import Grain
from pingtally.sinks.files import Folder
from pingtally.sinks.tables import DatedTable
from pingtally.sources.pings import PingSource
from tests.support.failures import stopping
from tests.support.results import to_arrow_table, assert_same, rows
from tests.support.tables import (
    add_file,
    at,
    make_core_ping,
    get_data_file_mtimes,
    day,
    make_migration_ping,
)

START, YESTERDAY = day("02-05"), TODAY - DAY


@pytest.fixture
def source(make_source):
    """Build a source with one client that pings on most days and a second, live-only client."""
    stable = [
        make_migration_ping("a", f"02-0{n} 10:00", document=f"{n}", fxa=True)
        for n in (5, 7, 8, 9)
    ]
    live = [make_migration_ping("b", f"02-0{n} 10:00", settings=False) for n in (8, 9)]
    return make_source(migration_stable=stable, migration_live=stable[1:] + live)


@pytest.fixture
def tables(source, output):
    return ReportTables(catalog.ATTEMPTS_BY_MINUTE, source, output)


def get_served_rows(tables: ReportTables) -> list[tuple]:
    """Return (day of month, side, attempts) for each row in the report history."""
    history = rows(tables.history(), "date", "side", "attempts")
    return [(date.day, side, attempts) for date, side, attempts in history]


@pytest.mark.parametrize("grain, days", [(Grain.RANGE, [5, 8]), (Grain.DAY, [5, 7, 8])])
def test_deploy_runs_backfill_daily_load_and_live_refresh(tables, grain, days):
    tables.deploy(START, TODAY, grain)
    assert get_served_rows(tables) == [
        *((n, "stable", 1) for n in days),
        (9, "live", 2),
    ]
    assert tables.stable.loaded_by(BACKFILL) == DateRange(START, day("02-07")).dates()
    assert tables.stable.loaded_by(DAILY_LOAD) == [YESTERDAY]


def test_interrupted_deploy_serves_previous_data_until_rerun(tables):
    tables.deploy(START, TODAY)
    rows_before = get_served_rows(tables)
    with stopping(DatedTable, "mark"):
        tables.deploy(day("02-07"), TODAY)
    assert get_served_rows(tables) == rows_before
    tables.deploy(day("02-07"), TODAY)
    assert get_served_rows(tables) == [
        (7, "stable", 1),
        (8, "stable", 1),
        (9, "live", 2),
    ]


def test_daily_load_rerun_overwrites_its_partition(tables, source):
    tables.load_day(YESTERDAY)
    tables.load_day(TODAY)
    add_file(
        source.folder,
        "migration_stable",
        [make_migration_ping("c", f"02-0{n} 10:00") for n in (7, 8)],
    )
    tables.load_day(TODAY)
    assert get_served_rows(tables) == [(7, "stable", 1), (8, "stable", 2)]


def test_no_missing_or_duplicate_dates_before_or_after_daily_load(tables):
    tables.backfill(day("02-07"), TODAY)
    tables.refresh_after_cutover(TODAY)
    assert get_served_rows(tables) == [(7, "stable", 1), (8, "live", 2), (9, "live", 2)]
    tables.load_day(TODAY)
    assert get_served_rows(tables) == [
        (7, "stable", 1),
        (8, "stable", 1),
        (9, "live", 2),
    ]


def test_live_refresh_uses_exclusive_cutoff_and_can_empty_table(tables):
    tables.refresh_live_at(at("02-08 10:00:00.000001").replace(tzinfo=timezone.utc))
    assert get_served_rows(tables) == [(8, "live", 2)]
    tables.refresh_live_at(at("02-09 10:00").replace(tzinfo=timezone.utc))
    assert get_served_rows(tables) == []
    with pytest.raises(ValueError, match="time zone"):
        tables.refresh_live_at(at("02-09 10:00"))


def test_catch_up_loads_only_missing_and_incomplete_partitions(tables):
    tables.load_dates([START], DAILY_LOAD)
    mtimes_before = get_data_file_mtimes(tables.stable.folder.path)
    with stopping(DatedTable, "mark"):
        tables.load_day(TODAY)

    missing_dates = DateRange(day("02-06"), YESTERDAY).dates()
    assert (
        tables.catch_up(START, TODAY)
        == tables.stable.loaded_by(CATCH_UP)
        == missing_dates
    )
    assert get_served_rows(tables) == [
        (5, "stable", 1),
        (7, "stable", 1),
        (8, "stable", 1),
    ]
    mtimes_after = get_data_file_mtimes(tables.stable.folder.path)
    assert mtimes_before.items() < mtimes_after.items()
    assert tables.catch_up(START, TODAY) == []
    assert get_data_file_mtimes(tables.stable.folder.path) == mtimes_after


def test_restate_is_idempotent_and_rewrites_only_partitions_with_late_pings(tables):
    tables.catch_up(START, TODAY)
    mtimes_before = get_data_file_mtimes(tables.stable.folder.join("date=2020-02-07"))
    for _ in range(2):
        assert restate([tables], DateRange(START, YESTERDAY)) == [YESTERDAY]
        assert get_served_rows(tables) == [
            (5, "stable", 1),
            (7, "stable", 1),
            (8, "stable", 2),
        ]
    assert (
        get_data_file_mtimes(tables.stable.folder.join("date=2020-02-07"))
        == mtimes_before
    )


def test_catch_up_after_interrupted_recompute_reloads_backfill_in_one_run(
    tables, source
):
    tables.deploy(START, TODAY)
    rows_before = get_served_rows(tables)
    with stopping(DatedTable, "mark"):
        tables.recompute(source, {START: "correction"})
    assert tables.catch_up(START, TODAY) == DateRange(START, day("02-07")).dates()
    assert get_served_rows(tables) == rows_before


def test_single_component_deploy_leaves_other_result_sets_unchanged(
    spark, source, output
):
    for report in ("attempts_by_minute", "component_attempts"):
        deploy(source, output, START, TODAY, report)
    other_report_mtimes = get_data_file_mtimes(f"{output}/attempts_by_minute")
    fxa_snapshot = to_arrow_table(
        spark.table("component_attempts").filter("component = 'fxa'")
    )

    add_file(
        source.folder,
        "migration_stable",
        [make_migration_ping("c", "02-06", fxa=True, settings=True)],
    )
    deployed = deploy(source, output, START, TODAY, "component_attempts", "settings")
    assert rows(
        summarize_deployment(deployed), "component", "side", "row_count", "last_date"
    ) == [
        ("settings", "live", 1, TODAY),
        ("settings", "stable", 1, day("02-06")),
    ]
    assert_same(
        spark.table("component_attempts").filter("component = 'fxa'"), fxa_snapshot
    )
    assert get_data_file_mtimes(f"{output}/attempts_by_minute") == other_report_mtimes


@pytest.mark.parametrize(
    "report, component",
    [
        ("nothing", None),
        ("component_attempts", "x"),
        ("attempts_by_minute", "fxa"),
        (None, "fxa"),
    ],
)
def test_unknown_selection_raises_without_writing_output(
    source, output, report, component
):
    with pytest.raises(catalog.UnknownSelection):
        deploy(source, output, HISTORY_START, TODAY, report, component)
    assert not Folder(source.spark, output).exists()


def test_registered_views_expose_table_updates_to_other_sessions(spark, source, output):
    tables = ReportTables(catalog.COMPONENT_ATTEMPTS, source, output)
    dashboard_session = spark.newSession()
    register(tables, "dashboards")
    assert rows(dashboard_session.table("dashboards.component_attempts")) == []

    tables.deploy(START, TODAY)
    register(tables, "dashboards")
    assert_same(
        dashboard_session.table("dashboards.component_attempts"), tables.history()
    )
    assert_same(
        dashboard_session.table("dashboards.component_attempts_fxa"),
        tables.publish("fxa"),
    )
    with pytest.raises(ValueError):
        register(tables, "dashboards; DROP TABLE pings")


def test_unified_pings_view_defaults_to_current_date(spark, source):
    register_unified_pings_view(source, "dashboards", TODAY)
    view_df = spark.table("dashboards.unified_pings")
    unified_df = source.unified(TODAY)
    assert view_df.dtypes == unified_df.dtypes
    assert_same(*(df.select("date", "document_id") for df in (view_df, unified_df)))

    today = current_date()
    add_file(
        source.folder, "migration_live", [make_migration_ping("now", midnight(today))]
    )
    register_unified_pings_view(source, "dashboards")
    dates = [
        date for (date,) in rows(spark.table("dashboards.unified_pings").select("date"))
    ]
    assert dates == [START, day("02-07"), YESTERDAY, TODAY, today]


def test_incremental_merge_matches_full_load_and_is_idempotent(
    spark, awkward, tmp_path
):
    source = PingSource(spark, awkward)
    full_table, incremental_table = (
        ClientStatusTable(spark, str(tmp_path / name)) for name in "ab"
    )
    assert full_table.catch_up(source, TODAY)

    assert incremental_table.catch_up(source, day("01-25"))
    snapshot = to_arrow_table(incremental_table.read())
    with stopping(Folder, "write_text"):
        incremental_table.catch_up(source, TODAY)
    assert_same(incremental_table.read(), snapshot)

    assert incremental_table.catch_up(source, TODAY)
    assert not incremental_table.catch_up(source, TODAY)
    assert not incremental_table.catch_up(source, YESTERDAY)
    assert_same(incremental_table.read(), full_table.read())


def test_merge_skips_duplicate_batch(spark, source, output):
    table = ClientStatusTable(spark, output)
    assert [table.merge(source.pings("migration"), "the batch") for _ in range(2)] == [
        True,
        False,
    ]
    first_and_last_seen = (at("02-05 10:00"), at("02-09 10:00"))
    assert rows(table.read()) == [
        ("a", *first_and_last_seen, 4, "100", ["fxa"], "partial")
    ]


def test_merge_writes_only_batch_clients_and_keeps_build_from_latest_ping(
    make_source, output
):
    def merge_batch(batch_id: str, *pings: dict) -> ClientStatusTable:
        source = make_source(migration_stable=list(pings))
        table = ClientStatusTable(source.spark, output)
        table.merge(source.pings("migration"), batch_id)
        return table

    first_batch = [
        make_migration_ping(client, "02-05 10:00", document="m", build="1")
        for client in "abcde"
    ]
    merge_batch("first", *first_batch, make_migration_ping(None, "02-05 10:00"))
    mtimes_before = get_data_file_mtimes(output)
    table = merge_batch(
        "second",
        make_migration_ping("a", "02-05 10:00", document="z", build="greater document"),
        make_migration_ping("b", "02-05 10:00", document="a", build="smaller document"),
        make_migration_ping("c", "02-06 10:00", build=None),
        make_migration_ping("d", "02-04 10:00", build="older"),
    )
    assert rows(table.read(), "client_id", "pings", "last_build") == [
        ("a", 2, "greater document"),
        ("b", 2, "1"),
        ("c", 2, None),
        ("d", 2, "1"),
        ("e", 1, "1"),
    ]
    mtimes_after = get_data_file_mtimes(output)
    assert mtimes_before.items() < mtimes_after.items()
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in mtimes_after.keys() - mtimes_before.keys()
        )
        == 4
    )


def test_promotion_rerun_appends_new_stable_only_pings(spark, source, output):
    PingTable(spark, output).promote(source, TODAY)
    mtimes_before = get_data_file_mtimes(output)
    duplicate = make_migration_ping("a", "02-05 10:00", document="5", fxa=True)
    add_file(
        source.folder,
        "migration_stable",
        [duplicate, make_migration_ping("only stable", "02-06 10:00")],
    )
    for _ in range(2):
        PingTable(spark, output).promote(source, TODAY)
        (new_file,) = (
            path
            for path in get_data_file_mtimes(output).keys() - mtimes_before.keys()
            if "date=" in str(path)
        )
        assert (
            pq.read_table(new_file)["client_info"][0]["client_id"].as_py()
            == "only stable"
        )


def test_sketch_backfill_writes_only_new_partition(source, output):
    backfill_daily_sketches(source, output, DateRange(START, day("02-07")))
    mtimes_before = get_data_file_mtimes(output)
    backfill_daily_sketches(source, output, DateRange(START, YESTERDAY))
    changed_files = get_data_file_mtimes(output).items() ^ mtimes_before.items()
    assert {path.parent.name for path, _ in changed_files} == {f"date={YESTERDAY}"}


def test_reports_ongoing_outage(spark, make_source):
    source = make_source(
        migration_stable=[make_migration_ping("a", "02-08 09:10")],
        migration_live=[make_migration_ping("a", "02-08 10:10")],
        core_live=[
            make_core_ping("b", at("02-08 09:30") + timedelta(hours=n))
            for n in range(27)
        ],
    )
    assert rows(collection_outages(spark, source.folder)) == [
        ("migration", at("02-08 11:00"), at("02-09 11:00"), 24, 1, 0, True)
    ]
