"""Test deployment consistency across daily loads, refreshes, redeployments and restatements."""

from collections import Counter
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pingtally.dates import DAY, TODAY, DateRange, midnight
from pingtally.ingest.uploads import decode
from pingtally.plain_sql import load_sql
from pingtally.plans import catalog
from pingtally.plans.closing import run_nightly_close
from pingtally.plans.deployment import deploy
from pingtally.plans.materialize import ReportTables
from pingtally.plans.metastore import register
from pingtally.plans.restatement import restate
from pingtally.sinks.tables import DatedTable
from pingtally.sources.pings import PING_KINDS
from pingtally.streaming.queries import keep_live_reports
from tests.support.failures import stopping
from tests.support.results import to_arrow_table, assert_same, to_records, rows, run_sql
from tests.support.tables import (
    add_file,
    at,
    make_core_ping,
    get_data_file_mtimes,
    day,
    make_migration_ping,
    make_upload,
)

pytestmark = pytest.mark.usefixtures("few_partitions")

START, YESTERDAY = day("01-28"), TODAY - DAY


@pytest.fixture
def source(make_source):
    """One client attempting two components daily. The live table holds the last four days."""
    dates = DateRange(START, TODAY).dates()
    timestamps = [at(f"{date:%m-%d} 10:00") for date in dates]
    pings = [
        make_migration_ping("a", ts, fxa=True, settings=False) for ts in timestamps
    ]
    return make_source(migration_stable=pings, migration_live=pings[-4:])


def sides(view) -> str:
    """Format each date from February 5 on as its day of month plus 's' (stable) or 'l' (live)."""
    date_sides = rows(
        view.filter("date >= '2020-02-05'").select("date", "side").distinct()
    )
    return " ".join(f"{date.day}{side[0]}" for date, side in date_sides)


def totals_by_sql(input_dir: str) -> dict[tuple, tuple[int, int]]:
    """Rows and sum by report, component, date and measure, of a fresh deployment, by SQL."""
    counts, sums = Counter(), Counter()
    for name in catalog.REPORTS:
        for row in to_records(run_sql(load_sql(name), input_dir)):
            for measure, value in row.items():
                if isinstance(value, int) and measure != "bucket":
                    counts[
                        key := (name, row.get("component"), row["date"], measure)
                    ] += 1
                    sums[key] += value
    return {key: (counts[key], sums[key]) for key in counts}


def index_by_key(result, *value_columns: str) -> dict[tuple, tuple]:
    key_columns = ("report", "component", "date", "measure")
    return {
        row[:4]: row[4:] for row in rows(result, *key_columns, *value_columns) if row[4]
    }


@pytest.fixture(scope="module")
def fresh_totals(sample) -> dict[tuple, tuple[int, int]]:
    return totals_by_sql(sample)


@pytest.mark.parametrize("age", [1, 8])
def test_redeploying_one_component_preserves_other_components(
    spark, source, output, tmp_path, age
):
    (old,) = deploy(source, output, START, TODAY - age * DAY, "component_attempts")
    other_components = to_arrow_table(old.view.filter("component != 'settings'"))
    mtimes_before = get_data_file_mtimes(output)
    (new,) = deploy(source, output, START, TODAY, "component_attempts", "settings")
    assert_same(
        spark.table("component_attempts").filter("component != 'settings'"),
        other_components,
    )
    assert mtimes_before.items() < get_data_file_mtimes(output).items()

    (fresh,) = deploy(
        source, str(tmp_path / "fresh"), START, TODAY, "component_attempts"
    )
    assert_same(new.view, fresh.view.filter("component = 'settings'"))

    tables = ReportTables(catalog.COMPONENT_ATTEMPTS, source, output)
    tables.run_due_jobs(midnight(TODAY) + timedelta(hours=12))
    assert_same(tables.history().drop("retries"), fresh.view.drop("retries"))


def test_date_with_missed_load_is_served_from_live_table(source, output):
    tables = ReportTables(catalog.COMPONENT_ATTEMPTS, source, output)
    tables.deploy(START, day("02-07"))
    tables.load_day(TODAY)
    assert sides(tables.history()) == "5s 6s 7l 8s"
    tables.refresh_after_cutover(TODAY)
    assert sides(tables.history()) == "5s 6s 7l 8s 9l"


def test_published_views_reflect_subsequent_jobs(spark, source, output):
    (deployed,) = deploy(
        source, output, START, day("02-07"), "component_attempts", "fxa"
    )
    register(ReportTables(deployed.report, source, output), "once")

    def get_view_sides() -> set[str]:
        views = [
            spark.table("component_attempts"),
            spark.table("component_attempts_fxa"),
        ]
        return set(
            map(sides, [*views, spark.newSession().table("once.component_attempts")])
        )

    tables = ReportTables(deployed.report, source, output)
    for today in ("02-07", "02-08", "02-09"):
        tables.refresh_after_cutover(day(today))
    assert get_view_sides() == {"5s 6s 7l 8l 9l"}
    tables.load_day(YESTERDAY)
    with stopping(DatedTable, "mark"):
        tables.load_day(YESTERDAY)
    assert get_view_sides() == {"5s 6s 7s 8l 9l"}


def copy_with_late_pings(input_dir: str, target: Path, uploads: list[dict] = ()) -> str:
    """Copy the input, backfilling the stable tables with missing pings dated before today."""
    target.mkdir()
    for path in Path(input_dir).iterdir():
        if not path.name.endswith("_stable.parquet"):
            (target / path.name).symlink_to(path)
    for kind in PING_KINDS:
        stable, live = (
            pq.read_table(f"{input_dir}/{kind}_{s}.parquet") for s in ("stable", "live")
        )
        pings = stable.to_pylist()
        seen_keys = {
            (ping["submission_timestamp"].date(), ping["document_id"]) for ping in pings
        }
        candidates = [*live.to_pylist(), *(uploads if kind == "migration" else ())]
        candidates = pa.Table.from_pylist(candidates, stable.schema).to_pylist()
        for ping in sorted(candidates, key=lambda ping: ping["submission_timestamp"]):
            key = (ping["submission_timestamp"].date(), ping["document_id"])
            if key not in seen_keys and key[0] < TODAY:
                seen_keys.add(key)
                pings.append(ping)
        pq.write_table(
            pa.Table.from_pylist(pings, stable.schema),
            target / f"{kind}_stable.parquet",
        )
    return str(target)


def test_interrupted_close_resumes_and_rewrites_only_affected_partitions(
    spark, source, output
):
    for report in ("attempts_by_minute", "hourly_client_totals"):
        deploy(source, output, START, TODAY, report)
    mtimes_before = get_data_file_mtimes(f"{output}/attempts_by_minute")
    add_file(
        source.folder,
        "migration_live",
        [make_migration_ping("b", "02-08 11:00", document="tie", fxa=True)],
    )
    add_file(
        source.folder,
        "migration_uploads",
        [make_upload("{}", "02-08 11:00", "tie"), make_upload("[")],
    )
    add_file(source.folder, "core_live", [make_core_ping("c", "02-06 10:00")])
    with stopping(DatedTable, "mark"):
        run_nightly_close(source, output, TODAY)
    run_nightly_close(source, output, TODAY)

    yesterday_df = spark.table("attempts_by_minute").filter(F.col("date") == YESTERDAY)
    assert rows(yesterday_df, "attempts", "partial_successes") == [(1, 1), (1, 1)]
    assert spark.table("hourly_client_totals").filter("client_count = 2").count() == 1
    changed_files = (
        get_data_file_mtimes(f"{output}/attempts_by_minute").items()
        ^ mtimes_before.items()
    )
    assert {path.parent.name for path, _ in changed_files} == {f"date={YESTERDAY}"}
    mtimes_after_close = get_data_file_mtimes(output)
    run_nightly_close(source, output, TODAY)
    assert get_data_file_mtimes(output) == mtimes_after_close
