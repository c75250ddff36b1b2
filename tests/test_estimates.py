"""Check that approximate results stay within their error bounds of the exact values."""

import bisect
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pingtally.dates import DateRange, midnight
from pingtally.estimates import active_clients, distributions, queries, sampling
from pingtally.plain_sql import load_sql, expand_subqueries
from pingtally.sources.pings import PING_KINDS, PingSource
from tests.support.results import rows, run_sql
from tests.support.tables import day


@pytest.fixture(params=["large_sample", "awkward", "empty"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def query_exact_rows(statement: str, folder: str) -> list[tuple]:
    return rows(run_sql(expand_subqueries(statement), folder))


def assert_near(estimates: list[tuple], exact: list[tuple], keys: int) -> None:
    for estimated_row, exact_row in zip(estimates, exact, strict=True):
        assert estimated_row[:keys] == exact_row[:keys]
        for estimate, count in zip(estimated_row[keys:], exact_row[keys:], strict=True):
            assert abs(estimate - count) <= (max(0.04 * count, 2) if count else 0)


def test_hourly_clients(spark, folder):
    counts_sql = """
        SELECT hour, count(DISTINCT client_id) FILTER (migrated) AS new,
            count(DISTINCT client_id) FILTER (NOT migrated) AS old, new + old
        FROM ${stable_activity} GROUP BY hour"""
    estimates = rows(queries.hourly_client_totals_approx(spark, folder))
    assert_near(estimates, query_exact_rows(counts_sql, folder), keys=1)
    assert all(new + old == total for _, new, old, total in estimates)


def test_rolling_clients(spark, folder):
    exact = query_exact_rows(load_sql("rolling_clients"), folder)
    assert_near(rows(queries.rolling_clients_approx(spark, folder)), exact, keys=2)


def test_sketches_stay_compact_and_accurate_at_high_cardinality(spark):
    date_range = DateRange(day("02-01"), day("02-02"))
    row_id = F.col("id")
    epoch_seconds = (
        midnight(date_range.first).timestamp() + F.floor(row_id / 300_000) * 86_400
    )
    activity_df = spark.range(600_000).select(
        (row_id % 400_000).cast("string").alias("client_id"),
        F.timestamp_seconds(epoch_seconds).alias("submission_timestamp"),
        F.lit(True).alias("migrated"),
    )
    hourly = rows(active_clients.estimate_hourly_clients(activity_df).drop("hour"))
    assert_near(hourly, [(300_000, 0, 300_000)] * 2, keys=0)
    duplicated_df = activity_df.union(activity_df).repartition(5)
    assert (
        rows(active_clients.estimate_hourly_clients(duplicated_df).drop("hour"))
        == hourly
    )

    sketches_df = active_clients.build_daily_sketches(activity_df)
    assert max(len(sketch) for (sketch,) in rows(sketches_df, "sketch")) < 17_000
    rolling_df = active_clients.estimate_rolling_clients(
        sketches_df, date_range, [1, 7]
    ).filter("side = 'either'")
    exact = [(date_range.first, 300_000, 300_000), (date_range.last, 300_000, 400_000)]
    assert_near(rows(rolling_df.drop("side")), exact, keys=1)


def test_duration_percentiles(spark, folder):
    durations = defaultdict(list)
    durations_sql = """
        SELECT date, component, duration FROM ${unified_component_rows} WHERE duration NOT NULL"""
    for date, component, duration in query_exact_rows(durations_sql, folder):
        durations[date, component].append(duration)

    estimates = rows(queries.duration_percentiles_approx(spark, folder))
    assert [row[:3] for row in estimates] == [
        (*key, len(group)) for key, group in durations.items()
    ]
    for date, component, count, *percentiles in estimates:
        values = durations[date, component]
        assert percentiles == sorted(percentiles) and set(percentiles) <= set(values)
        for quantile, estimate in zip((0.5, 0.95, 0.99), percentiles):
            assert (
                bisect.bisect_left(values, estimate) <= (quantile + 0.005) * count + 1
            )
            assert (
                bisect.bisect_right(values, estimate) >= (quantile - 0.005) * count - 1
            )


def test_heavy_clients(spark, folder):
    ping_counts_sql = """
        SELECT client_info.client_id AS client, count(*) FROM migration_stable
        WHERE client NOT NULL GROUP BY client"""
    counts = query_exact_rows(ping_counts_sql, folder)
    total = sum(count for _, count in counts)
    heavy_hitters = [
        (client, count, total) for client, count in counts if count * 500 >= total
    ]
    assert rows(queries.heavy_clients_approx(spark, folder)) == heavy_hitters


def test_small_sample_finds_all_heavy_hitters_at_threshold(spark):
    row_id = F.col("id")
    client_id = F.when(row_id % 2 == 0, row_id % 20).otherwise(row_id).cast("string")
    pings_df = spark.range(400_000).select(
        F.struct(client_id.alias("client_id")).alias("client_info")
    )
    expected = sorted((str(client), 20_000, 400_000) for client in range(0, 20, 2))
    assert rows(distributions.find_heavy_hitters(pings_df, one_in=20)) == expected
    assert rows(distributions.find_heavy_hitters(pings_df, one_in=19)) == []
    with pytest.raises(ValueError):
        distributions.find_heavy_hitters(pings_df, one_in=10**9)


def test_client_sample_keeps_all_pings_for_ten_percent_of_clients(spark, folder):
    ping_counts_sql = """
        SELECT client_id, count(*) FILTER (kind = 0), count(*) FILTER (kind = 1),
            count(*) FILTER (kind = 2)
        FROM (
            SELECT client_info.client_id, 0 AS kind FROM migration_stable
            UNION ALL SELECT client_info.client_id, 1 FROM baseline_stable
            UNION ALL SELECT client_id, 2 FROM core_stable
        ) WHERE client_id NOT NULL GROUP BY client_id"""
    population = query_exact_rows(ping_counts_sql, folder)
    sampled = rows(queries.client_sample(spark, folder))
    assert set(sampled) <= set(population) and len(set(sampled)) == len(sampled)
    assert (
        abs(len(sampled) - len(population) / 10) <= 1.5 * math.sqrt(len(population)) + 1
    )


def test_subsampling_matches_direct_sampling(spark, sample, tmp_path):
    source = PingSource(spark, sample)
    half_sample = sampling.write_sample(source, str(tmp_path / "half"), 0.5)
    assert all(
        half_sample.pings(kind).schema == source.pings(kind).schema
        for kind in PING_KINDS
    )
    direct_df, subsampled_df = (
        queries.client_sample(spark, src.folder) for src in (source, half_sample)
    )
    assert rows(direct_df) == rows(subsampled_df)
