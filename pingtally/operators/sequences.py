"""Skew-safe window aggregates over the preceding or following rows of each key.

``Window.partitionBy(client)`` sorts all of a client's rows in one task, and a cloned device can
send a third of all pings. This module splits such hot keys into blocks of consecutive rows and runs
the window within each block. The key's other blocks are pre-aggregated and added to the block as a
single carry row. The rows are shuffled once, and the result does not depend on the block
boundaries.

``lag``, ``lead``, cumulative sums and as-of joins are all expressed this way.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pingtally.functions.arithmetic import as_column
from pingtally.sinks.scratch import stored

Aggregate = Callable[[Column], Column]

# Session config key and default for the row count at which a key is considered hot.
HEAVY_KEY_ROWS = "spark.pingtally.heavyKeyRows"
DEFAULT_HEAVY_KEY_ROWS = 50_000

# Maximum number of hot keys and of block boundaries. When the cap is reached, no unsplit key and
# no block holds more than about 1 / MAX_PARTS of the rows.
MAX_PARTS = 10_000

# Expected number of sampled rows for a key at the hot-key threshold, and for a block.
_HITS_PER_KEY, _HITS_PER_BLOCK = 40, 8

_BLOCK = "_block"
_CARRIED = "_carried"
_RANK = "_rank"


@dataclass(frozen=True)
class WindowAggregate:
    """An ``aggregate`` of preceding or following non-null values; if None, the nearest value."""

    value: Column
    aggregate: Aggregate | None
    ahead: bool

    def over_window(self) -> Column:
        """Return the aggregate expression for a window frame ordered towards the current row."""
        return (
            self.aggregate(self.value) if self.aggregate else F.last(self.value, True)
        )

    def over_group(self, sort_key: Column) -> Column:
        """Return the aggregate expression for an unordered group of rows."""
        if self.aggregate:
            return self.aggregate(self.value)
        nearest_by = F.min_by if self.ahead else F.max_by
        return nearest_by(self.value, F.when(self.value.isNotNull(), sort_key))


def before(value: Column | str, aggregate: Aggregate | None = None) -> WindowAggregate:
    """Aggregate preceding rows by sum, min, max or bit_or; default to the last non-null value."""
    return WindowAggregate(as_column(value), aggregate, ahead=False)


def after(value: Column | str, aggregate: Aggregate | None = None) -> WindowAggregate:
    """Aggregate following rows by sum, min, max or bit_or; default to the first non-null value."""
    return WindowAggregate(as_column(value), aggregate, ahead=True)


@dataclass(frozen=True)
class Sequences:
    """A window per ``key``, sorted by ``order``, whose first column is numeric or a timestamp.

    Hot keys, for which ``heavy`` is true, are split on that column (as a double) at the ``cuts``.
    Rows of a key that tie on that column therefore stay in the same block; see ``merge_ties``.
    """

    key: Sequence[str]
    order: Sequence[str]
    heavy: Column | None = None
    cuts: Sequence[float] = ()

    @classmethod
    def sampled(
        cls, df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Sequences:
        """Find hot keys and balanced block boundaries from a small sample of ``df``.

        Only the key columns and the first order column are read. The sample affects only load
        balancing, so it can come from the raw pings upstream of the rows to be annotated.
        """
        hot_key_threshold = int(
            df.sparkSession.conf.get(HEAVY_KEY_ROWS, str(DEFAULT_HEAVY_KEY_ROWS))
        )
        min_sample_count = min(_HITS_PER_KEY, hot_key_threshold)
        sample = (
            df.select(*key_cols, order_cols[0])
            .sample(min_sample_count / hot_key_threshold, seed=0)
            .select(
                F.xxhash64(*key_cols).alias("key"),
                F.col(order_cols[0]).cast("double").alias("position"),
            )
            .persist()
        )
        try:
            hot_key_hashes, boundaries = _find_hot_keys_and_boundaries(
                sample, min_sample_count
            )
        finally:
            sample.unpersist()
        return cls(
            key_cols, order_cols, F.xxhash64(*key_cols).isin(hot_key_hashes), boundaries
        )

    def merge_ties(self, df: DataFrame, **agg_funcs: Aggregate) -> DataFrame:
        """Merge a hot key's rows that are identical outside the columns named in ``agg_funcs``.

        Block boundaries cannot separate duplicate rows, so they are merged before the shuffle
        instead. Other keys are too small to need this and are left unchanged.
        """
        if not self.cuts:
            return df
        group_cols = [name for name in df.columns if name not in agg_funcs]
        aggregates = [
            agg_func(F.col(name)).alias(name) for name, agg_func in agg_funcs.items()
        ]
        hot_key_rows = df.filter(self.heavy)
        merged = (
            hot_key_rows.groupBy(*group_cols).agg(*aggregates)
            if agg_funcs
            else hot_key_rows.distinct()
        )
        return df.filter(~self.heavy).unionByName(merged)

    def reusable(self, df: DataFrame) -> DataFrame:
        """Materialize an expensive DataFrame if hot keys will make ``annotate`` read it twice."""
        return stored(df) if self.cuts else df

    def annotate(self, df: DataFrame, **window_aggs: WindowAggregate) -> DataFrame:
        """Add a column per aggregate over the key's preceding or following rows; null if none."""
        if not self.cuts:
            return _apply_window_aggregates(df, self.key, self.order, window_aggs)

        def include_carry_value(name: str, agg: WindowAggregate) -> WindowAggregate:
            value = F.when(F.isnull(_CARRIED), agg.value).otherwise(
                F.col(f"{_CARRIED}.{name}")
            )
            return replace(agg, value=value)

        blocks = self._in_blocks(df)
        annotated = _apply_window_aggregates(
            blocks.unionByName(
                self._carried_into(blocks, window_aggs), allowMissingColumns=True
            ),
            [*self.key, _BLOCK],
            self.order,
            {name: include_carry_value(name, agg) for name, agg in window_aggs.items()},
            F.isnull(_CARRIED),
        )
        return annotated.filter(F.isnull(_CARRIED)).drop(_BLOCK, _CARRIED)

    def with_running_totals(self, df: DataFrame, **counts: str) -> DataFrame:
        """Add the cumulative sum of each count column per key, including the current row."""
        annotated = self.annotate(
            df, **{name: before(count_col, F.sum) for name, count_col in counts.items()}
        )
        totals = {
            name: F.zeroifnull(name) + F.col(count_col)
            for name, count_col in counts.items()
        }
        return annotated.withColumns(totals)

    def _in_blocks(self, df: DataFrame) -> DataFrame:
        """Add each row's block index, which is null unless its key is hot."""
        position = F.when(self.heavy, F.col(self.order[0]).cast("double"))
        splits = [-math.inf, *self.cuts, math.inf]
        bucketizer = Bucketizer(splits=splits, inputCol="_position", outputCol=_BLOCK)
        bucketed = bucketizer.transform(df.withColumn("_position", position))
        return bucketed.select(*df.columns, F.col(_BLOCK).cast("int"))

    def _carried_into(
        self, blocks: DataFrame, window_aggs: dict[str, WindowAggregate]
    ) -> DataFrame:
        """Build one carry row per hot-key block, with aggregates over the key's other blocks."""
        sort_key = F.struct(*self.order)
        summaries = (
            blocks.filter(self.heavy)
            .groupBy(*self.key, _BLOCK)
            .agg(
                *(
                    agg.over_group(sort_key).alias(name)
                    for name, agg in window_aggs.items()
                )
            )
        )
        block_aggs = {
            name: replace(agg, value=F.col(name)) for name, agg in window_aggs.items()
        }
        carry_rows = _apply_window_aggregates(summaries, self.key, [_BLOCK], block_aggs)
        return carry_rows.select(
            *self.key, _BLOCK, F.struct(*window_aggs).alias(_CARRIED)
        )


def _find_hot_keys_and_boundaries(
    sample: DataFrame, min_sample_count: int
) -> tuple[list[int], list[float]]:
    """Return keys with at least ``min_sample_count`` rows, and boundaries that split them evenly.

    Only a small multiple of ``MAX_PARTS`` values is collected, regardless of the sample size.
    """
    counts = sample.groupBy("key").count().filter(F.col("count") >= min_sample_count)
    hot_key_counts = dict(counts.orderBy(F.desc("count")).take(MAX_PARTS))
    if not hot_key_counts:
        return [], []
    fraction = min(1.0, MAX_PARTS * _HITS_PER_BLOCK / sum(hot_key_counts.values()))
    subsample = (
        sample.filter(F.col("key").isin(*hot_key_counts))
        .sample(fraction, seed=1)
        .dropna()
    )
    positions = sorted(row["position"] for row in subsample.collect())
    return list(hot_key_counts), sorted(set(positions[::_HITS_PER_BLOCK]))


def _apply_window_aggregates(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    window_aggs: dict[str, WindowAggregate],
    *sort_prefix: Column,
) -> DataFrame:
    """Apply the aggregates as window functions. Both directions sort by ``sort_prefix`` first."""
    # Repartition first to avoid shuffling the aggregate inputs, which can be wider than the rows.
    df = df.repartition(*key_cols) if key_cols else df
    asc_window = Window.partitionBy(*key_cols).orderBy(*sort_prefix, *order_cols)
    if len({agg.ahead for agg in window_aggs.values()}) > 1:
        # Both directions must break ties consistently.
        df = df.withColumn(_RANK, F.row_number().over(asc_window))
        order_cols = [_RANK]
    desc_window = Window.partitionBy(*key_cols).orderBy(
        *sort_prefix, *map(F.desc, order_cols)
    )
    frames = [
        w.rowsBetween(Window.unboundedPreceding, -1) for w in (asc_window, desc_window)
    ]
    results = {
        name: agg.over_window().over(frames[agg.ahead])
        for name, agg in window_aggs.items()
    }
    return df.withColumns(results).drop(_RANK)
