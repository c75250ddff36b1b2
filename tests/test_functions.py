"""Boundary and edge case tests for column expressions."""

import random
from datetime import date, datetime

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pingtally.dates import DAY, DateRange, merge_into_ranges
from pingtally.functions import component_sets, date_sets
from pingtally.functions.arithmetic import checked_bigint, parse_digits, floor_to
from pingtally.functions.metrics import version
from pingtally.functions.time import HOUR_SECONDS, time_within, utc_date, utc_floor
from pingtally.sources.schemas import COMPONENTS
from tests.support.results import to_arrow_table, rows
from tests.support.tables import at, day, make_migration_ping

UTC_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates an expression on the given values of column ``x``."""

    def run(expression, values: list, data_type: pa.DataType | None = None) -> list:
        df = spark.createDataFrame(pa.table({"x": pa.array(values, data_type)}))
        return to_arrow_table(df.select(expression))[0].to_pylist()

    return run


def test_floor_to_is_exact_beyond_double_precision(evaluate):
    values = [0, 4, 5, -1, -5, -6, 2**53 + 3, -(2**53) - 3, 2**63 - 1]
    assert evaluate(floor_to("x", 5), [*values, None]) == [
        *(v // 5 * 5 for v in values),
        None,
    ]


def test_parse_digits_accepts_only_ascii_digits(evaluate):
    valid = {"7": 7, "007": 7, "999": 999}
    invalid = ["1000", "", " 7", "7 ", "7\n", "-7", "+7", "7.0", "٣", None]
    expected = [*valid.values(), *[None] * len(invalid)]
    assert evaluate(parse_digits("x", max_digits=3), [*valid, *invalid]) == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_checked_bigint_raises_on_overflow(evaluate, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    decimal_col = F.col("x").cast("decimal(30,0)")
    assert evaluate(checked_bigint(decimal_col), [2**63 - 1, None]) == [2**63 - 1, None]
    with pytest.raises(Exception, match="does not fit into 64 bits"):
        evaluate(checked_bigint(decimal_col + 1), [2**63 - 1])


def test_dates_and_hours_use_utc_regardless_of_session_time_zone(evaluate):
    timestamps = [
        at("02-08 23:59:59.999999"),
        at("02-09 00:00"),
        datetime(1969, 12, 31, 23, 59, 59, 1),
    ]
    hours = [ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps]
    assert evaluate(utc_date("x"), timestamps, UTC_TIMESTAMP_TYPE) == [
        ts.date() for ts in timestamps
    ]
    assert (
        evaluate(utc_floor("x", HOUR_SECONDS), timestamps, UTC_TIMESTAMP_TYPE) == hours
    )
    in_range = time_within("x", [DateRange.day(day("02-08"))])
    assert evaluate(in_range, timestamps, UTC_TIMESTAMP_TYPE) == [True, False, False]


def test_version_uses_first_exact_key_match(make_source):
    versions_by_client = {
        "a": [("history", "2"), ("history", "3")],
        "b": [None, (None, "9"), ("History", "8"), ("history", "02 ")],
        "c": [("history", None), ("history", "3")],
        "d": [("logins", "3")],
        "e": [],
        "f": None,
    }
    pings = [
        make_migration_ping(client, "02-01", versions=entries)
        for client, entries in versions_by_client.items()
    ]
    pings_df = make_source(migration_stable=pings).pings("migration")
    actual = dict(rows(pings_df.select("client_info.client_id", version("history"))))
    assert actual == dict.fromkeys(versions_by_client) | {"a": "2", "b": "02 "}


def test_bitmasks_decode_to_component_names_and_outcome(evaluate):
    partial_mask = component_sets.BITS["history"] | component_sets.BITS["addons"]
    masks = [0, partial_mask, component_sets.ALL_COMPONENTS_MASK]
    expected_names = [[], ["addons", "history"], sorted(COMPONENTS)]
    assert evaluate(component_sets.names("x"), masks) == expected_names
    assert evaluate(component_sets.outcome("x"), masks) == [
        "success",
        "partial",
        "failure",
    ]


@pytest.mark.parametrize("lasting", [1, 7, 70])
def test_date_bitsets_span_multiple_words(spark, lasting):
    date_range = DateRange(day("01-01"), day("05-20"))
    rng = random.Random(lasting)
    events = [
        (key, date_range.first + rng.randrange(-80, 150) * DAY)
        for key in [*range(9)] * 3
    ]
    events += [(9, date_range.first + offset * DAY) for offset in (63, 64, 127, 128)]
    actual_df = (
        spark.createDataFrame([*events, (0, None), (10, None)], "key int, seen date")
        .groupBy("key")
        .agg(date_sets.collect(F.col("seen"), date_range, lasting).alias("dates"))
        .withColumn(
            "date",
            F.explode(F.sequence(F.lit(date_range.first), F.lit(date_range.last))),
        )
        .filter(date_sets.contains("dates", "date", date_range))
    )
    covered = {
        (key, start + offset * DAY)
        for key, start in events
        for offset in range(lasting)
    }
    expected = [
        (key, dt) for key, dt in covered if date_range.first <= dt <= date_range.last
    ]
    assert rows(actual_df, "key", "date") == sorted(expected)


def test_merges_consecutive_dates_into_ranges():
    dates = [day("03-01"), day("02-28"), day("02-29"), day("02-28"), day("03-03")]
    assert merge_into_ranges(dates) == [
        DateRange(day("02-28"), day("03-01")),
        DateRange.day(day("03-03")),
    ]
    assert merge_into_ranges([]) == DateRange(day("03-02"), day("03-01")).dates() == []
    with pytest.raises(ValueError):
        DateRange.through(date.max).dates()
