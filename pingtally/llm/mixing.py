"""Mix sources according to target weights and distribute the result across shuffled shards.

1. Compute each source's target word count from its weight, capped at a maximum number of epochs.
2. Order each source's documents by a seeded hash. Draw full epochs, then further documents in that
   order until the target is met. Group consecutive draws into blocks, which gives each source an
   exact block quota.
3. Recursively bisect the shard range. Each tree node splits its source quotas between its children
   with a multivariate hypergeometric draw. This is equivalent to shuffling and splitting all
   blocks, but needs only their counts.
4. Assign each shard its ranges of every source's permuted blocks, then shuffle within the shard.

Only IDs and sizes are shuffled. The cumulative sums in step 2 are computed in two levels, so a task
processes about the square root of a source's document count. Unpartitioned windows process only one
row per source.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pingtally.llm.text import split_words
from pingtally.models.shipping import register_pickle_by_value
from pingtally.operators.joins import broadcast_if_small
from pingtally.sinks.scratch import stored, working_tables

register_pickle_by_value(__name__)

# NumPy's sampler requires fewer than 10**9 items. The prime is larger, so it is coprime to any quota.
_MAX_BLOCKS = 500_000_000
_PRIME = 2_654_435_761
_LEVELS_PER_TASK = 5
_NODE_SCHEMA = "low long, high long, source_no int, first long, blocks long"


@dataclass(frozen=True)
class MixPlan:
    """Settings for a mix of ``volume`` times the corpus word count, up to ``max_epochs`` per source.

    Each shard holds about ``shard_words`` words. Each block holds ``block_documents`` draws, or more
    if needed to keep the block count within the sampler's limit.
    """

    volume: float = 1.0
    max_epochs: int = 2
    shard_words: int = 1_000_000
    block_documents: int = 8
    seed: int = 0


def document_sizes(docs: DataFrame) -> DataFrame:
    """Return distinct rows of ``doc_id``, ``source`` and ``size`` (word count, 0 for null text)."""
    word_count = F.size(split_words("text")).cast("long")
    return stored(docs.select("doc_id", "source", word_count.alias("size")).distinct())


def assign_cyclic_weights(sizes: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign weights from ``cycle`` round-robin to sources sorted by code point, nulls last."""
    cycle_idx = (
        F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    ) % len(cycle)
    weight = F.lit([float(weight) for weight in cycle])[cycle_idx]
    return sizes.select("source").distinct().withColumn("weight", weight)


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, plan: MixPlan = MixPlan()
) -> DataFrame:
    """Return ``source_no``, ``n_documents`` with words, ``source_size`` and ``target`` per source.

    Targets are allocated by water-filling: a capped source's shortfall is redistributed by weight,
    so all uncapped sources reach the same level of words per unit weight. With sources sorted by
    when they reach their cap, that level is the maximum of the levels obtained by capping each
    prefix of sources.
    """
    source_weights = weights.groupBy(F.col("source").alias("weighted")).agg(
        F.max("weight").alias("weight")
    )
    cap = plan.max_epochs * F.col("source_size")
    weight = F.col("weight")
    global_window = Window.partitionBy()
    cap_window = Window.orderBy(F.try_divide(cap, weight).asc_nulls_last(), "source")
    capped_words = F.sum(cap).over(cap_window) - cap
    uncapped_weight = (
        F.sum(weight).over(global_window) - F.sum(weight).over(cap_window) + weight
    )
    level = F.try_divide(
        plan.volume * F.sum("source_size").over(global_window) - capped_words,
        uncapped_weight,
    )
    return (
        sizes.groupBy("source")
        .agg(
            F.count_if(F.col("size") > 0).alias("n_documents"),
            F.sum("size").alias("source_size"),
        )
        .join(source_weights, F.col("source").eqNullSafe(F.col("weighted")), "left")
        .withColumn("weight", F.greatest(weight.cast("double"), F.lit(0.0)))
        .withColumn("level", F.when(weight > 0, level).otherwise(0.0))
        .select(
            "source",
            F.row_number()
            .over(Window.orderBy(F.asc_nulls_last("source")))
            .alias("source_no"),
            "n_documents",
            "source_size",
            F.least(cap, weight * F.max("level").over(global_window)).alias("target"),
        )
    )


def mix_sources(
    sizes: DataFrame, weights: DataFrame, plan: MixPlan = MixPlan()
) -> DataFrame:
    """Add ``source_size``, ``target``, ``taken`` words and ``placements`` to ``document_sizes`` rows.

    ``weights`` has ``source`` and ``weight`` columns. ``placements`` lists the zero-based ``shard``
    and ``position`` of each occurrence of the document in the mix. Documents are never split, and
    each source is within half a document of its target. The result is deterministic for a given
    input and seed.

    Null is treated as a regular source. Sources without a positive weight and documents without
    words are never sampled. Ties in the seeded order go to the smaller ID. Other columns are
    ignored, and empty input returns an empty result.
    """
    with working_tables(sizes.sparkSession) as materialize:
        sources = materialize(
            compute_source_targets(sizes, weights, plan).withColumnRenamed(
                "source", "name"
            )
        )
        documents = (
            sizes.select("doc_id", "source", "size")
            .join(
                broadcast_if_small(sources, 64 + F.octet_length("name")),
                F.col("source").eqNullSafe(F.col("name")),
            )
            .withColumn("document", F.struct("doc_id", "source_no", "size"))
        )
        ranked = materialize(
            _rank_in_seeded_order(documents.where(F.col("size") > 0), plan.seed)
        )
        draws = materialize(
            _expand_draws(
                ranked, broadcast_if_small(materialize(_select_final_draws(ranked)))
            )
        )
        n_draws, total_words = (
            draws.agg(F.count("*"), F.sum("document.size")).fillna(0).first()
        )

        block_documents = max(plan.block_documents, math.ceil(n_draws / _MAX_BLOCKS))
        blocks = draws.withColumn("block", F.expr(f"draw div {block_documents}"))
        quotas = materialize(
            blocks.groupBy("source_no").agg((F.max("block") + 1).alias("quota"))
        )
        shards = _assign_blocks_to_shards(
            quotas, max(1, math.ceil(total_words / plan.shard_words)), plan.seed
        )
        shard_window = Window.partitionBy("shard").orderBy(
            F.xxhash64(F.lit(plan.seed), "source_no", "draw"), "source_no", "draw"
        )
        placements = (
            blocks.join(shards, ["source_no", "block"])
            .withColumn("position", F.row_number().over(shard_window) - 1)
            .groupBy("document")
            .agg(
                F.sort_array(F.collect_list(F.struct("shard", "position"))).alias(
                    "placements"
                )
            )
        )
        placements_or_empty = F.coalesce("placements", F.array())
        return stored(
            documents.join(placements, "document", "left").select(
                *("doc_id", "size", "source_size", "target"),
                (F.col("size") * F.size(placements_or_empty)).alias("taken"),
                "source",
                placements_or_empty.alias("placements"),
            )
        )


def build_mixed_corpus(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """Return one row of ``docs`` per placement in ``mix``, ordered by position within each shard.

    Adds ``shard`` and ``position``, overwriting any existing columns with those names. Rows are
    deduplicated so that each position appears once per shard.
    """
    sampled = mix.where(F.col("taken") > 0).select(
        F.col("doc_id").alias("taken_id"), "placements"
    )
    row_with_shard = F.col("row").withField("shard", F.col("shard"))
    shard_window = Window.partitionBy("shard").orderBy("position")
    return (
        docs.select(F.struct("*").alias("row"))
        .join(
            broadcast_if_small(sampled, 32 * (1 + F.size("placements"))),
            F.col("row.doc_id").eqNullSafe(F.col("taken_id")),
        )
        .select("row", F.inline("placements"))
        .withColumn(
            "repeated",
            F.lag("position").over(shard_window).eqNullSafe(F.col("position")),
        )
        .where(~F.col("repeated"))
        .select(row_with_shard.withField("position", F.col("position")).alias("row"))
        .select("row.*")
    )


def _rank_in_seeded_order(documents: DataFrame, seed: int) -> DataFrame:
    """Compute zero-based ``rank`` and inclusive cumulative words (``through``) within each source."""
    sort_key = F.xxhash64(F.lit(seed), "doc_id")
    documents = documents.withColumn(
        "lot", F.pmod(sort_key, F.ceil(F.sqrt("n_documents")))
    )
    source_window = Window.partitionBy("source_no").orderBy("lot")
    bucket_offsets = (
        documents.groupBy("source_no", "lot")
        .agg(F.count("*").alias("members"), F.sum("size").alias("words"))
        .withColumns(
            {c: F.sum(c).over(source_window) - F.col(c) for c in ("members", "words")}
        )
    )
    bucket_window = Window.partitionBy("source_no", "lot").orderBy(sort_key, "document")
    return documents.join(bucket_offsets, ["source_no", "lot"]).select(
        *("document", "source_no", "n_documents", "source_size", "target"),
        (F.col("members") + F.row_number().over(bucket_window) - 1).alias("rank"),
        (F.col("words") + F.sum("size").over(bucket_window)).alias("through"),
    )


def _full_epochs() -> Column:
    return F.floor(F.col("target") / F.col("source_size"))


def _remainder() -> Column:
    return F.col("target") - _full_epochs() * F.col("source_size")


def _select_final_draws(ranked: DataFrame) -> DataFrame:
    """Select the extra document that brings each source closest to its target, if any gets closer."""
    fits_remainder = F.col("through") <= _remainder()
    gaps = ranked.groupBy("source_no").agg(
        F.count_if(fits_remainder).alias("last_slot"),
        F.min(
            _remainder() - F.when(fits_remainder, F.col("through")).otherwise(0)
        ).alias("gap"),
    )
    abs_error = F.abs(F.col("gap") - F.col("document.size"))
    return (
        ranked.where(~fits_remainder)
        .join(broadcast_if_small(gaps), "source_no")
        .where(abs_error < F.col("gap"))
        .groupBy("source_no", "last_slot")
        .agg(F.min(F.struct(abs_error, "rank"))["rank"].alias("last_rank"))
    )


def _expand_draws(ranked: DataFrame, final_draws: DataFrame) -> DataFrame:
    """Return one row per draw of a document, numbered consecutively within its source."""
    partial_epoch_slot = F.when(F.col("through") <= _remainder(), F.col("rank")).when(
        F.col("rank") == F.col("last_rank"), F.col("last_slot")
    )

    def get_draw_index(epoch: Column) -> Column:
        offset = F.when(epoch < _full_epochs(), F.col("rank")).otherwise(
            partial_epoch_slot
        )
        return epoch * F.col("n_documents") + offset

    draw_indices = F.array_compact(
        F.transform(F.sequence(F.lit(0), _full_epochs()), get_draw_index)
    )
    return ranked.join(final_draws, "source_no", "left").select(
        "document", "source_no", F.explode(draw_indices).alias("draw")
    )


def split_quotas(quotas: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Distribute each source's ``quota`` across equally sized shards.

    Each row assigns a number of a source's ``blocks`` to a ``shard``, starting at slot ``first``.
    """

    def expand_node(node: pd.DataFrame) -> pd.DataFrame:
        return pd.concat(
            _split_node(node.sort_values("source_no"), _LEVELS_PER_TASK, seed)
        )

    nodes = quotas.selectExpr(
        "0L AS low",
        f"{n_shards}L AS high",
        "source_no",
        "0L AS first",
        "quota AS blocks",
    )
    for _ in range(math.ceil((n_shards - 1).bit_length() / _LEVELS_PER_TASK)):
        nodes = nodes.groupBy("low").applyInPandas(expand_node, _NODE_SCHEMA)
    return nodes.select(F.col("low").alias("shard"), "source_no", "first", "blocks")


def _split_node(node: pd.DataFrame, levels: int, seed: int) -> list[pd.DataFrame]:
    """Bisect the node's shard range ``[low, high)`` up to ``levels`` deep and return the leaves."""
    if node.empty or not levels or node["high"].iat[0] - node["low"].iat[0] == 1:
        return [node]
    low = int(node["low"].iat[0])
    high = int(node["high"].iat[0])
    mid = (low + high) // 2
    counts = node["blocks"].to_numpy()
    left_total = int(counts.sum()) * (mid - low) // (high - low)
    left_counts = np.random.default_rng([seed, low, high]).multivariate_hypergeometric(
        counts, left_total
    )
    children = (
        node.assign(high=mid, blocks=left_counts)[left_counts > 0],
        node.assign(
            low=mid, first=node["first"] + left_counts, blocks=counts - left_counts
        )[left_counts < counts],
    )
    return [leaf for child in children for leaf in _split_node(child, levels - 1, seed)]


def _assign_blocks_to_shards(quotas: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Assign each block a ``shard``, mapping slots to blocks by a per-source affine permutation."""
    slots = F.sequence("first", F.col("first") + F.col("blocks") - 1)
    shift = F.pmod(F.xxhash64(F.lit(seed), "source_no"), F.col("quota"))
    return (
        split_quotas(quotas, n_shards, seed)
        .join(broadcast_if_small(quotas), "source_no")
        .withColumn("slot", F.explode(slots))
        .withColumn("block", (F.col("slot") * _PRIME + shift) % F.col("quota"))
        .select("source_no", "block", "shard")
    )
