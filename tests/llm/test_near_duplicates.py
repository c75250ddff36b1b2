import random
from collections import Counter, defaultdict

import pytest

from pingtally.llm import components, near_duplicates, queries
from pingtally.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from pingtally.llm.sketches import SimilarityConfig
from pingtally.sinks.scratch import stored
from tests.llm.support import (
    collect_by_doc_id,
    make_documents_df,
    apply_random_edits,
    ascii_lower,
    make_edge_case_df,
    edge_case_rows,
    generate_text,
    spaced_words,
    with_clashing_columns,
)


def brute_force(texts: dict[int, str], threshold_pct: int) -> dict[int, dict]:
    shingle_sets = {}
    inverted_index = defaultdict(list)
    parent = {}

    def find(doc_id):
        return doc_id if parent[doc_id] == doc_id else find(parent[doc_id])

    for doc_id, text in texts.items():
        words = spaced_words(ascii_lower(text))
        starts = range(max(len(words) - 4, bool(words)))
        shingles = shingle_sets[doc_id] = {
            tuple(words[start : start + 5]) for start in starts
        }
        parent[doc_id] = doc_id
        for other_id, overlap in Counter(
            other_id for s in shingles for other_id in inverted_index[s]
        ).items():
            if 100 * overlap >= threshold_pct * (
                len(shingles) + len(shingle_sets[other_id]) - overlap
            ):
                min_root, max_root = sorted((find(doc_id), find(other_id)))
                parent[max_root] = min_root
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    return {
        n: {
            "doc_id": n,
            "n_shingles": len(shingle_sets[n]),
            "component_id": find(n),
            "kept": find(n) == n,
        }
        for n in texts
    }


def test_sample_matches_brute_force(spark, sample, sample_texts):
    expected = brute_force(sample_texts, 85)
    assert sum(not row["kept"] for row in expected.values()) > 50
    assert collect_by_doc_id(queries.near_duplicates(spark, sample)) == expected


def test_clusters_near_threshold_stay_connected_across_small_cells(
    spark, no_broadcasts
):
    chain = [generate_text(1, 150)]
    for step in range(25):
        chain.append(apply_random_edits(chain[-1], step, 2))
    variants = [
        apply_random_edits(generate_text(2, 400), seed, 1 + seed % 9)
        for seed in range(100, 160)
    ]
    without_original = [
        apply_random_edits(generate_text(3, 110), seed, 1 + seed % 3)
        for seed in range(200, 260)
    ]
    boilerplate = [
        f"{generate_text(4, 60)} {generate_text(seed, seed % 25)}"
        for seed in range(300, 350)
    ]
    texts = (
        chain + variants + without_original + boilerplate + [variants[0].upper()] * 20
    )
    random.Random(0).shuffle(texts)
    groups_df = near_duplicate_groups(
        make_documents_df(spark, texts), SimilarityConfig(0.85), cell_documents=6
    )
    assert collect_by_doc_id(groups_df) == brute_force(dict(enumerate(texts)), 85)


def test_links_pairs_at_threshold_but_not_below(spark):
    def make_prefix(seed: int, n_shingles: int) -> str:
        return " ".join(generate_text(seed, 2004).split()[: n_shingles + 4])

    cases = [(1, 20), (1, 17), (2, 2000), (2, 1700), (3, 2000), (3, 1699)]
    docs = make_documents_df(
        spark, [*(make_prefix(*case) for case in cases), "A b", "a\nB", "a b c"]
    )
    groups = collect_by_doc_id(near_duplicate_groups(docs, SimilarityConfig(0.85)))
    assert [groups[n]["component_id"] for n in range(9)] == [0, 0, 2, 2, 4, 5, 6, 6, 8]


def test_large_near_duplicate_cluster_needs_about_one_tile_per_cell(spark, monkeypatch):
    tile_counts = []
    original_verify = near_duplicates._verified_links

    def verify_spy(tiles, *args):
        tile_counts.append(tiles.count())
        return original_verify(tiles, *args)

    monkeypatch.setattr(near_duplicates, "_verified_links", verify_spy)
    docs = make_documents_df(
        spark,
        [apply_random_edits(generate_text(1, 300), seed, 1) for seed in range(2000)],
    )
    groups = collect_by_doc_id(near_duplicate_groups(docs, cell_documents=20))
    assert {row["component_id"] for row in groups.values()} == {0}
    assert sum(tile_counts) < 2 * 2000 / 20


def test_edge_case_rows_match_brute_force(spark):
    groups_df = near_duplicate_groups(make_edge_case_df(spark))
    expected = brute_force({row["doc_id"]: row["text"] for row in edge_case_rows()}, 80)
    assert collect_by_doc_id(groups_df) == expected
    assert groups_df.count() == len(edge_case_rows())


def test_deduplication_keeps_one_row_per_group_and_all_columns(spark):
    duplicate = {"doc_id": 9, "text": generate_text(2, 50)}
    texts = [
        generate_text(1, 200),
        apply_random_edits(generate_text(1, 200), 0, 1),
        "",
        "",
        None,
        duplicate,
        duplicate,
    ]
    docs = with_clashing_columns(make_documents_df(spark, texts))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [0, 2, 3, 4, 9]


def test_rejects_threshold_too_low_for_sketches():
    with pytest.raises(ValueError):
        SimilarityConfig(threshold=0.05)


def test_connected_components_converges_quickly_on_long_shuffled_path(
    spark, monkeypatch
):
    nodes = random.Random(0).sample(range(300), 300)
    iterations = []
    edges = [sorted(pair, reverse=True) for pair in zip(nodes, nodes[1:])] + [
        (1001, 1000)
    ]
    edges_df = spark.createDataFrame(edges, "node long, parent long")
    has_converged = components._all_stars
    monkeypatch.setattr(
        components, "_all_stars", lambda df: iterations.append(1) or has_converged(df)
    )
    components_df = components.connected_components(edges_df, stored)
    assert sorted(map(tuple, components_df.collect())) == [
        (n, 0) for n in range(1, 300)
    ] + [(1001, 1000)]
    assert len(iterations) <= 10
