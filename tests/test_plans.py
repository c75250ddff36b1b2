"""Test the physical plan properties that determine cost at scale."""

import re

import pytest
from pyspark.sql import functions as F

from pingtally.analysis.failures import detect_build_regressions
from pingtally.analysis.journeys import build_app_intervals
from pingtally.dates import HISTORY_START, TODAY, DateRange
from pingtally.functions.time import submission_date
from pingtally.operators.sequences import HEAVY_KEY_ROWS
from pingtally.plans.catalog import ATTEMPTS_BY_MINUTE, REPORTS, RunContext
from pingtally.plans.materialize import ReportTables
from pingtally.plans.metastore import register_unified_pings_view
from pingtally.queries import QUERIES
from pingtally.sources.pings import STABLE, PingSource
from tests.support.tables import day

FIELDS = ("client_id", "document_id", "app_build", "device_model", "migration_versions")
FIELDS += ("any_failures", "failure_reason", "success_reason", "total_duration")


@pytest.fixture
def plan_of(capsys, configure):
    configure("spark.sql.debug.maxToStringFields", "1000")

    def capture_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def count_plan_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "name, scans, shuffles, fields",
    [
        ("attempts_by_minute", 1, 2, "client_id any_failures"),
        ("attempts_by_minute_build", 1, 2, "client_id app_build any_failures"),
        ("component_failure_counts", 1, 2, "client_id any_failures"),
        ("hourly_client_totals", 3, 2, "client_id"),
        ("total_duration_histogram", 1, 2, "client_id total_duration"),
        ("component_failure_reasons", 2, 1, "migration_versions failure_reason"),
        ("component_success_reasons", 2, 1, "migration_versions success_reason"),
        ("component_duration_histogram", 1, 1, "migration_versions total_duration"),
        (
            "component_attempts",
            2,
            2,
            "client_id document_id migration_versions any_failures success_reason",
        ),
    ],
)
def test_report_prunes_columns_and_minimizes_scans_and_shuffles(
    spark, sample, plan_of, name, scans, shuffles, fields
):
    context = RunContext(
        PingSource(spark, sample), STABLE, [DateRange(HISTORY_START, TODAY)]
    )
    plan = plan_of(REPORTS[name].compute(context))
    read_schemas = " ".join(re.findall(r"ReadSchema: (.*)", plan))
    assert [field for field in FIELDS if field in read_schemas] == fields.split()
    assert (
        count_plan_nodes(plan, "Scan parquet"),
        count_plan_nodes(plan, "Exchange"),
    ) == (scans, shuffles)
    for filters in re.findall(r"PushedFilters: (.*submission_timestamp.*)", plan) or [
        ""
    ]:
        assert (
            "GreaterThanOrEqual(submission_timestamp" in filters
            and "LessThan(" in filters
        )
    assert not re.search("Window|SortMergeJoin|Python", plan)


@pytest.mark.parametrize(
    "name, shuffles",
    [("migration_funnel", 2), ("ping_sequence_gaps", 1), ("stuck_clients", 2)],
)
def test_unskewed_pings_are_shuffled_by_client_once(
    spark, sample, plan_of, configure, name, shuffles
):
    configure(HEAVY_KEY_ROWS, "1000000")
    assert (
        count_plan_nodes(plan_of(QUERIES[name](spark, sample)), "Exchange") == shuffles
    )


@pytest.mark.parametrize("name", ["outcomes_by_legacy_version", "retry_recovery"])
def test_skewed_pings_are_partitioned_by_block_without_joins(
    spark, sample, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, sample))
    assert re.search(r"hashpartitioning\(client_id#\d+, _block#\d+", plan)
    assert not re.search("Join|Cartesian|Python", plan)


def test_high_cardinality_builds_stay_ordered_across_blocks(spark, sample, plan_of):
    build = (F.crc32("document_id") % 300).cast("string")
    pings_df = PingSource(spark, sample).table("migration_stable")
    regressions_df = detect_build_regressions(
        pings_df.withColumn(
            "client_info", F.col("client_info").withField("app_build", build)
        )
    )
    assert re.search(
        r"hashpartitioning\(component#\d+, _block#\d+", plan_of(regressions_df)
    )
    history_rows = sorted(
        row[1:] for row in regressions_df.collect() if row.component == "history"
    )
    builds, _, _, previous_builds, *_ = zip(*history_rows)
    assert len(builds) > 250 and previous_builds == (None, *builds[:-1])


@pytest.mark.parametrize(
    "name", ["retry_recovery", "time_to_recover", "recovery_by_upgrade"]
)
def test_unused_failure_reason_column_is_pruned(spark, sample, plan_of, name):
    read_schemas = re.findall(
        r"ReadSchema: (.*)", plan_of(QUERIES[name](spark, sample))
    )
    assert read_schemas and not any(
        "failure_reason" in schema for schema in read_schemas
    )


def test_single_date_query_scans_only_stable_or_live_table(
    spark, sample, output, plan_of
):
    tables = ReportTables(ATTEMPTS_BY_MINUTE, PingSource(spark, sample), output)
    tables.deploy(HISTORY_START, TODAY)
    today_plan = plan_of(tables.publish().filter(f"date = '{TODAY}'"))
    history_plan = plan_of(tables.publish().filter(f"date = '{HISTORY_START}'"))
    assert (
        count_plan_nodes(today_plan, "Scan parquet")
        == count_plan_nodes(history_plan, "Scan parquet")
        == 1
    )
    assert re.search(rf"PartitionFilters: .*= {HISTORY_START}", history_plan)
    assert "PartitionFilters" not in today_plan


@pytest.mark.parametrize("partitioned", [False, True])
def test_unified_pings_date_filter_is_pushed_down(
    spark, sample, tmp_path, plan_of, partitioned
):
    source = PingSource(spark, str(tmp_path) if partitioned else sample)
    for name in ("migration_stable", "migration_live") if partitioned else ():
        pings_df = PingSource(spark, sample).table(name).select(submission_date(), "*")
        pings_df.write.partitionBy("date").parquet(source.path(name))
    QUERIES["unified_pings"](spark, source.folder)
    register_unified_pings_view(source, "pruned", TODAY)
    expected = source.pings("migration", STABLE, [DateRange.day(day("01-20"))]).count()

    for view in ("unified_pings", "pruned.unified_pings"):
        filtered_df = spark.sql(
            f"SELECT document_id FROM {view} WHERE date = '2020-01-20'"
        )
        plan = plan_of(filtered_df)
        partition_pattern = r"PartitionFilters: .*\(date#\d+ = 2020-01-20\)"
        pushdown_pattern = r"PushedFilters: .*LessThan\(submission_timestamp,2020-01-21"
        assert re.search(partition_pattern if partitioned else pushdown_pattern, plan)
        assert filtered_df.count() == expected > 0


def test_rolling_clients_scans_only_dates_in_lookback_window(spark, sample, plan_of):
    plan = plan_of(QUERIES["rolling_clients"](spark, sample, start=day("02-07")))
    filters = re.findall(r"PushedFilters: (.*)", plan)
    assert filters and all(
        "GreaterThanOrEqual(submission_timestamp,2020-01-11" in f for f in filters
    )


def test_interval_starts_are_computed_once_for_skewed_clients(spark, sample, plan_of):
    plan = plan_of(build_app_intervals(PingSource(spark, sample).activity()))
    assert count_plan_nodes(plan, "Scan parquet") == 2 and "_stable.parquet" not in plan
