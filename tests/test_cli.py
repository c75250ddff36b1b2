"""End-to-end CLI tests covering deployment and subsequent daily runs."""

import pytest

from pingtally.cli import main
from pingtally.ingest.ping_table import PingTable
from pingtally.ingest.uploads import UploadTables
from pingtally.plans.client_status import ClientStatusTable
from pingtally.streaming.reports import LiveAttempts
from tests.support.results import rows
from tests.support.tables import (
    add_file,
    make_core_ping,
    make_migration_ping,
    make_upload,
)


@pytest.fixture
def source(make_source):
    pings = [make_migration_ping("a", f"03-0{n} 10:00", fxa=False) for n in range(1, 7)]
    return make_source(
        migration_stable=pings,
        migration_live=[*pings[2:], make_migration_ping("late", "03-04 10:00")],
        core_stable=[make_core_ping("b", "03-01 10:00", app="Lite")],
        migration_uploads=[make_upload("{}")],
    )


@pytest.fixture
def run(source, output, capsys):
    """Provide a helper that runs a CLI command for a day in March and returns its stdout lines."""

    def run_command(command: str, today: int = 3) -> list[str]:
        date_args = ["--start", "2020-03-01", "--today", f"2020-03-0{today}"]
        main(
            [*command.split(), "--input", source.folder, "--output", output, *date_args]
        )
        return capsys.readouterr().out.splitlines()

    return run_command


def test_report_lifecycle_across_multiple_days(spark, source, run):
    def run_and_read_view(command: str, today: int) -> str:
        run(f"{command} --report attempts_by_minute --database daily", today)
        view_rows = rows(
            spark.table("daily.attempts_by_minute"), "date", "side", "attempts"
        )
        return ", ".join(
            f"{date.day} {side} {attempts}" for date, side, attempts in view_rows
        )

    history = "1 stable 1, 2 stable 1"
    assert run_and_read_view("deploy", 3) == f"{history}, 3 live 1"
    assert run_and_read_view("refresh-live", 4) == f"{history}, 3 live 1, 4 live 2"
    history += ", 3 stable 1"
    assert run_and_read_view("load-day", 4) == f"{history}, 4 live 2"
    assert run_and_read_view("catch-up", 6) == f"{history}, 4 stable 1, 5 stable 1"
    assert run_and_read_view("restate", 6) == f"{history}, 4 stable 2, 5 stable 1"
    assert run_and_read_view("backfill --grain day", 5) == f"{history}, 4 live 2"
    assert run_and_read_view("keep-live --once", 5) == f"{history}, 4 live 2, 5 live 1"
    superseded = [path.split("/attempts_by_minute/")[1] for path in run("superseded")]
    assert superseded == ["stable/v00000001", "live/v00000001", "live/v00000002"]


def test_deploy_prints_build_summary(run):
    assert run("deploy --report component_attempts --component fxa") == [
        "report\tcomponent\tside\trow_count\tfirst_date\tlast_date",
        "component_attempts\tfxa\tlive\t1\t2020-03-03\t2020-03-03",
        "component_attempts\tfxa\tstable\t2\t2020-03-01\t2020-03-02",
    ]


def test_legacy_app_is_configurable(spark, output, run):
    run(
        "backfill --report hourly_client_totals --database lite --legacy-app Lite Android beta"
    )
    assert rows(
        spark.table("lite.hourly_client_totals"), "unmigrated_client_count"
    ) == [(1,)]
    run("query migration_funnel --legacy-app Lite Android beta")
    assert rows(
        spark.read.parquet(f"{output}/migration_funnel.parquet"), "entered"
    ) == [(1,)]


def test_unknown_report_raises_usage_error(run, capsys):
    with pytest.raises(SystemExit):
        run("deploy --report nothing")
    assert "choose from attempts_by_minute" in capsys.readouterr().err


def test_ping_and_client_tables_load_incrementally(spark, source, output, run):
    for today in (3, 5):
        for command in ("ingest", "promote", "merge-clients"):
            run(command, today)
        add_file(source.folder, "migration_uploads", [make_upload("{}")])
    assert UploadTables(spark, f"{output}/uploads").read().count() == 2
    assert PingTable(spark, f"{output}/migration_pings").read().count() == 7
    clients_df = ClientStatusTable(spark, f"{output}/client_status").read()
    assert rows(clients_df, "client_id", "pings") == [("a", 4)]


def test_streams_and_queries_respect_date_arguments(spark, source, output, run):
    run("stream live_attempts --once", today=4)
    live_df = LiveAttempts(source, f"{output}/streams/live_attempts").read()
    assert rows(live_df, "attempts") == [(2,)]
    run("query adoption_curve")
    curve_df = spark.read.parquet(f"{output}/adoption_curve.parquet")
    assert rows(curve_df, "migrated_total", "newly_migrated") == [(1, 0), (1, 1)]
