import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from pingtally.llm import queries
from pingtally.llm.mixing import (
    MixPlan,
    assign_cyclic_weights,
    document_sizes,
    mix_sources,
    build_mixed_corpus,
    split_quotas,
)
from tests.llm.support import (
    collect_by_doc_id,
    make_edge_case_df,
    edge_case_rows,
    spaced_words,
)

SIZES_SCHEMA = "doc_id long, source string, size long"


def compute_redistributed_targets(sizes: dict, weights: dict, volume: float) -> dict:
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining = volume * sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source in targets
            if targets[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def assert_mix(
    mix: dict[int, dict], volume: float = 1.5, weights: dict | None = None
) -> None:
    rows_by_source = defaultdict(list)
    for row in mix.values():
        rows_by_source[row["source"]].append(row)
    sorted_sources = sorted(rows_by_source, key=lambda source: (source is None, source))
    weights = weights or {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)
    }
    sizes = {
        source: sum(row["size"] for row in rows)
        for source, rows in rows_by_source.items()
    }
    targets = defaultdict(int, compute_redistributed_targets(sizes, weights, volume))
    for source, rows in rows_by_source.items():
        assert all(row["source_size"] == sizes[source] for row in rows)
        assert all(row["target"] == pytest.approx(targets[source]) for row in rows)
        assert all(row["taken"] == row["size"] * len(row["placements"]) for row in rows)
        copy_counts = [len(row["placements"]) for row in rows if row["size"]] or [0]
        assert max(copy_counts) <= min(2, min(copy_counts) + 1)
        target_error = abs(sum(row["taken"] for row in rows) - targets[source])
        assert target_error <= max(row["size"] for row in rows) / 2 + 1e-6
    placements = sorted(
        tuple(p.values()) for row in mix.values() for p in row["placements"]
    )
    shard_sizes = Counter(shard for shard, _ in placements)
    assert placements == [
        (shard, pos) for shard in shard_sizes for pos in range(shard_sizes[shard])
    ]


def test_sample_mix_meets_source_targets(spark, sample, sample_texts):
    mix = collect_by_doc_id(queries.source_mix(spark, sample))
    assert {doc_id: row["size"] for doc_id, row in mix.items()} == {
        doc_id: len(spaced_words(text)) for doc_id, text in sample_texts.items()
    }
    assert_mix(mix)


def test_shards_are_balanced_mixed_and_independent_of_partitioning(request, spark):
    rng = random.Random(0)
    sources = ["hot"] * 8 + ["Z", "a", "a", "é", "b", "b", "b", None]
    rows = [(n, rng.choice(sources), rng.choice([0, 5, 5, 20])) for n in range(6000)]
    sizes_df = spark.createDataFrame([*rows, (-1, "silent", 0)], SIZES_SCHEMA)
    weights_df = assign_cyclic_weights(sizes_df, (5, 2, 1))
    plan = MixPlan(1.5, shard_words=1500, block_documents=2)
    mix = collect_by_doc_id(mix_sources(sizes_df, weights_df, plan))
    assert_mix(mix)

    hot_flags_by_shard = defaultdict(list)
    for row in mix.values():
        for placement in row["placements"]:
            hot_flags_by_shard[placement["shard"]].append(row["source"] == "hot")
    shard_sizes = list(map(len, hot_flags_by_shard.values()))
    assert len(hot_flags_by_shard) > 32 and max(shard_sizes) - min(shard_sizes) <= 8
    assert np.ptp([np.mean(flags) for flags in hot_flags_by_shard.values()]) < 0.35

    request.getfixturevalue("no_broadcasts")
    assert (
        collect_by_doc_id(
            mix_sources(sizes_df.repartition(3, "size"), weights_df, plan)
        )
        == mix
    )


@pytest.mark.parametrize("volume", [0.3, 9.0])
def test_excludes_sources_with_zero_or_missing_weight(spark, volume):
    sizes_df = spark.createDataFrame(
        [(n, "abcd"[n % 4], 10) for n in range(80)], SIZES_SCHEMA
    )
    weights_df = spark.createDataFrame(
        [("a", 3), ("b", 1), ("c", 0), ("x", 5)], "source string, weight int"
    )
    assert_mix(
        collect_by_doc_id(mix_sources(sizes_df, weights_df, MixPlan(volume))),
        volume,
        {"a": 3, "b": 1},
    )


def test_split_quotas_preserves_totals_with_hypergeometric_variance(spark):
    quotas = {1: 30_000, 2: 9_999, 3: 1}
    quotas_df = spark.createDataFrame(list(quotas.items()), "source_no int, quota long")
    allocations = (
        split_quotas(quotas_df, n_shards=400, seed=0)
        .toArrow()
        .to_pandas()
        .sort_values("shard")
    )
    assert set(allocations.groupby("shard")["blocks"].sum()) == {100}
    for source, source_rows in allocations.groupby("source_no"):
        assert [*source_rows["first"], quotas[source]] == [
            0,
            *source_rows["blocks"].cumsum(),
        ]
    assert allocations[allocations["source_no"] == 1]["blocks"].var() == pytest.approx(
        100 * 0.75 * 0.25, rel=0.2
    )


def test_builds_mixed_corpus_from_edge_case_rows(spark):
    docs = make_edge_case_df(spark)
    sizes_df = document_sizes(docs)
    mix_df = mix_sources(
        sizes_df, assign_cyclic_weights(sizes_df, (5, 2, 1)), MixPlan(1.5)
    )
    assert_mix(mix := collect_by_doc_id(mix_df))
    assert mix_df.count() == len(edge_case_rows()) - 1
    texts = {row["doc_id"]: row["text"] for row in edge_case_rows()}
    expected = [
        (*p.values(), texts[doc_id])
        for doc_id, row in mix.items()
        for p in row["placements"]
    ]
    actual = (
        build_mixed_corpus(docs, mix_df).select("shard", "position", "text").collect()
    )
    assert list(map(tuple, actual)) == sorted(expected)
