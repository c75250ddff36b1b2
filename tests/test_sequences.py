"""Test that per-key window aggregates match a Python reference for any block boundaries."""

import operator
import random
from collections import Counter
from functools import reduce

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pingtally.operators.sequences import HEAVY_KEY_ROWS, Sequences, after, before
from tests.support.results import to_records, rows

AGGREGATES = {
    "sum": (F.sum, operator.add),
    "min": (F.min, min),
    "max": (F.max, max),
    "bits": (F.bit_or, operator.or_),
}


@pytest.fixture(scope="module")
def events() -> list[dict]:
    """Events with two skewed keys (one null), many small keys and long runs of null values."""
    rng = random.Random(3)
    return [
        {
            "key": rng.choice(["large", None, f"small-{rng.randrange(30)}"]),
            "time": (time := rng.randrange(60)),
            "serial": serial,
            "value": (
                None if 20 <= time < 40 else rng.choice([None, rng.randrange(-9, 99)])
            ),
        }
        for serial in range(400)
    ]


def reference_window_aggregates(events: list[dict]) -> list[dict]:
    ordered = sorted(events, key=lambda event: (event["time"], event["serial"]))
    results = []
    for index, event in enumerate(ordered):
        result = dict(event)
        for direction, frame in (
            ("before", ordered[:index][::-1]),
            ("after", ordered[index + 1 :]),
        ):
            values = [row["value"] for row in frame if row["key"] == event["key"]]
            values = [value for value in values if value is not None]
            result[direction] = values[0] if values else None
            for name, (_, combine) in AGGREGATES.items():
                result[f"{name}_{direction}"] = (
                    reduce(combine, values) if values else None
                )
        results.append(result)
    return sorted(results, key=lambda result: result["serial"])


@pytest.mark.parametrize(
    "cuts", [[], [30.0], [-5.0, 99.0], list(map(float, range(60))), None]
)
def test_window_aggregates_are_independent_of_block_boundaries(spark, events, cuts):
    df = spark.createDataFrame(pa.Table.from_pylist(events))
    partition_by = ["key"]
    order_by = ["time", "serial"]
    if cuts is None:
        sequences = Sequences.sampled(df, partition_by, order_by)
        assert sequences.cuts
    else:
        sequences = Sequences(
            partition_by,
            order_by,
            ~F.col("key").startswith("small").eqNullSafe(True),
            cuts,
        )
    window_aggregates = {"before": before("value"), "after": after("value")} | {
        f"{name}_{direction.__name__}": direction("value", aggregate)
        for name, (aggregate, _) in AGGREGATES.items()
        for direction in (before, after)
    }
    annotated_df = sequences.annotate(df, **window_aggregates).orderBy("serial")
    assert to_records(annotated_df) == reference_window_aggregates(events)


def test_ties_are_ordered_consistently_in_both_directions(spark):
    df = spark.range(40).select(
        F.lit("key").alias("key"), (F.col("id") % 2).alias("time")
    )
    one = F.lit(1)
    counts_df = Sequences(["key"], ["time"]).annotate(
        df, earlier=before(one, F.sum), later=after(one, F.sum)
    )
    assert rows(counts_df.fillna(0), "earlier", "later") == [
        (n, 39 - n) for n in range(40)
    ]


@pytest.mark.parametrize("large_key", ["clone", None])
def test_bursty_skewed_key_is_balanced_across_partitions(spark, configure, large_key):
    configure(HEAVY_KEY_ROWS, "2000")
    row_id = F.col("id")
    is_skewed = F.col("id") % 3 == 0
    df = spark.range(120_000).select(
        F.when(is_skewed, F.lit(large_key))
        .otherwise(row_id.cast("string"))
        .alias("key"),
        F.when(is_skewed, row_id).otherwise(row_id * 10**9).alias("time"),
    )
    annotated_df = Sequences.sampled(df, ["key"], ["time"]).annotate(
        df, previous=before("time")
    )
    counts_df = annotated_df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.count("previous")
    )
    _, partition_sizes, non_null_counts = zip(*rows(counts_df))
    assert sum(non_null_counts) == 39_999
    assert max(partition_sizes) < 1.5 * 120_000 / 8


def test_keys_below_skew_threshold_are_not_split(spark, events, configure):
    configure(HEAVY_KEY_ROWS, "1000")
    df = spark.createDataFrame(pa.Table.from_pylist(events))
    sequences = Sequences.sampled(df, ["key"], ["time"])
    assert not sequences.cuts
    assert sequences.merge_ties(df) is df


def test_skewed_key_duplicates_are_aggregated_before_shuffle(spark):
    records = [("clone", 1, 1)] * 500 + [
        ("clone", 2, 1),
        ("other", 1, 1),
        ("other", 1, 1),
    ]
    df = spark.createDataFrame(records, "key string, time int, pings int")
    merged_df = Sequences.sampled(df, ["key"], ["time"]).merge_ties(df, pings=F.sum)
    assert Counter(rows(merged_df)) == {
        ("clone", 1, 500): 1,
        ("clone", 2, 1): 1,
        ("other", 1, 1): 2,
    }
