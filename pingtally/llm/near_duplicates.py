"""Near-duplicate document clustering with bottom-k MinHash sketches.

1. Documents with identical shingle sets are deduplicated, keeping the smallest id.
2. Sketch values are added to an inverted index. Near duplicates share most of their sketch values,
   so indexing only the rarest values of each sketch (prefix filtering) still finds them. This
   prevents boilerplate from producing long posting lists.
3. Indexed documents are bucketed into cells of bounded size by the smallest id in their posting
   lists. Each task processes a tile of one or two cells: it counts sketch overlaps, filters by the
   union-sketch estimate, verifies on the full sets, and emits one edge per document, not all pairs.
4. The first pass compares the cells of each bucket along a binary tree, which resolves a cluster of
   near duplicates of any size in linear work. The second pass compares every pair of cells that
   still share a posting list but are not in the same component, so no edge is missed.

Aggregates are materialized before being joined back, so adaptive execution can split skewed keys.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pingtally.llm.components import connected_components
from pingtally.llm.corpus import exclude_documents
from pingtally.llm.sketches import (
    SimilarityConfig,
    find_component_roots,
    build_shingle_sets,
)
from pingtally.llm.text import map_chunks
from pingtally.models.shipping import register_pickle_by_value
from pingtally.operators.joins import broadcast_if_small
from pingtally.sinks.scratch import stored, working_tables

register_pickle_by_value(__name__)

# When sizing cells, a document takes one slot per this many shingles, rounded up.
_SHINGLES_PER_SLOT = 2000


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    cell_documents: int = 256,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Two documents are linked if the Jaccard similarity of their word shingle sets, with A-Z
    lower-cased, is at least the threshold. ``component_id`` is the smallest id in the connected
    component, and that document is marked ``kept``. Shingles are compared by 64-bit hash.
    ``cell_documents`` controls task size and does not affect the result.

    A text shorter than one shingle yields a single shingle. Null or empty texts have no shingles,
    and rows with a null id get a null component; both are never linked and always kept. Duplicate
    rows produce duplicate results, and other columns are ignored. The threshold is inclusive.
    Texts are never truncated, and empty input produces an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    with working_tables(docs.sparkSession) as materialize:
        sketches = materialize(_build_sketches(texts, similarity))
        duplicates = _find_exact_duplicates(sketches, materialize)
        postings = materialize(
            _build_inverted_index(
                exclude_documents(sketches, duplicates), similarity, materialize
            )
        )
        candidates = materialize(
            postings.groupBy("node", "n_shingles").agg(F.min("head").alias("head"))
        )
        sets = materialize(
            _build_full_shingle_sets(
                texts, broadcast_if_small(candidates.select("node")), similarity
            )
        )

        cells = _assign_cells(
            candidates, F.lit(None).cast("long"), cell_documents, materialize
        )
        edges = _verified_links(_build_tree_tiles(cells), cells, sets, similarity)
        edges = connected_components(edges, materialize)

        unresolved = _find_unresolved_postings(postings, edges, materialize)
        cells = _assign_cells_by_component(unresolved, cell_documents, materialize)
        tiles = _build_shared_list_tiles(unresolved, cells, materialize)
        new_edges = _verified_links(tiles, cells, sets, similarity)
        edges = connected_components(edges.union(new_edges), materialize)

        component = F.coalesce("parent", "node")
        return stored(
            sketches.join(duplicates, "doc_id", "left")
            .withColumn("node", F.coalesce("node", "doc_id"))
            .join(edges, "node", "left")
            .select(
                "doc_id",
                "n_shingles",
                component.alias("component_id"),
                component.eqNullSafe(F.col("doc_id")).alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows of ``docs`` kept by ``near_duplicate_groups``, without duplicate rows."""
    flagged = stored(
        near_duplicate_groups(docs, similarity)
        .groupBy("doc_id")
        .agg(F.bool_or("kept").alias("kept"), F.count("*").alias("rows"))
        .filter(~F.col("kept") | (F.col("rows") > 1))
    )
    repeated_ids = broadcast_if_small(flagged.filter("kept").select("doc_id"))
    deduplicated = docs.join(repeated_ids, "doc_id", "left_semi").dropDuplicates(
        ["doc_id", "text"]
    )
    return exclude_documents(docs, flagged).unionByName(deduplicated)


def _build_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each document's sketch and, if it is linkable, a fingerprint of its shingle set."""

    def sketch_batch(batch: pa.RecordBatch) -> dict:
        sets = build_shingle_sets(batch["text"], similarity.shingle_words)
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": [len(shingles) for shingles in sets],
            "fingerprint": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
            "sketch": [shingles[: similarity.sketch_size] for shingles in sets],
        }

    is_linkable = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    return map_chunks(
        texts,
        sketch_batch,
        "doc_id long, n_shingles long, fingerprint binary, sketch array<long>",
    ).withColumn("fingerprint", F.when(is_linkable, F.col("fingerprint")))


def _find_exact_duplicates(sketches: DataFrame, materialize: Callable) -> DataFrame:
    """Map each duplicate ``doc_id`` to ``node``, the smallest id with the same shingle set."""
    canonical = materialize(
        sketches.groupBy("fingerprint")
        .agg(F.min("doc_id").alias("node"), F.max("doc_id").alias("last"))
        .filter(F.col("node") < F.col("last"))
    )
    duplicates = sketches.join(canonical, "fingerprint").filter(
        F.col("doc_id") > F.col("node")
    )
    return materialize(duplicates.select("doc_id", "node").distinct())


def _build_full_shingle_sets(
    texts: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def shingle_batch(batch: pa.RecordBatch) -> dict:
        return {
            "node": batch["node"],
            "shingles": build_shingle_sets(batch["text"], similarity.shingle_words),
        }

    candidate_texts = texts.withColumnRenamed("doc_id", "node").join(
        nodes, "node", "left_semi"
    )
    sets = map_chunks(candidate_texts, shingle_batch, "node long, shingles array<long>")
    return sets.filter("size(shingles) > 0")


def _build_inverted_index(
    sketches: DataFrame, similarity: SimilarityConfig, materialize: Callable
) -> DataFrame:
    """Build prefix-filtered postings: ``value``, ``node`` and ``head`` (the value's smallest node).

    A near duplicate lacks at most ``slack`` values of a sketch, so the rarest value that the two
    share is among the ``slack + 1`` rarest of either. Values unique to one sketch rank first.
    """
    postings = sketches.select(
        F.col("doc_id").alias("node"), "n_shingles", F.explode("sketch").alias("value")
    )
    shared_values = materialize(
        postings.groupBy("value")
        .agg(F.count("*").alias("frequency"), F.min("node").alias("head"))
        .filter(F.col("frequency") > 1)
    )
    numerator, denominator = similarity.ratio
    slack = F.least(
        F.lit(similarity.slack),
        F.expr(f"n_shingles * {denominator - numerator} div {numerator}"),
    )
    n_unshared = F.least("n_shingles", F.lit(similarity.sketch_size)) - F.size("shared")
    prefix_length = F.greatest(slack + 1 - n_unshared, F.lit(0)).cast("int")
    return (
        postings.join(broadcast_if_small(shared_values, 48), "value")
        .groupBy("node", "n_shingles")
        .agg(
            F.sort_array(F.collect_set(F.struct("frequency", "value", "head"))).alias(
                "shared"
            )
        )
        .select("node", "n_shingles", F.inline(F.slice("shared", 1, prefix_length)))
        .drop("frequency")
    )


def _find_unresolved_postings(
    postings: DataFrame, edges: DataFrame, materialize: Callable
) -> DataFrame:
    """Return the postings whose list spans more than one ``component``, with the list's length."""
    component = F.coalesce("parent", "node")
    with_component = postings.join(edges, "node", "left").withColumn(
        "component", component
    )
    unresolved_values = materialize(
        with_component.groupBy("value")
        .agg(
            (F.min("component") < F.max("component")).alias("mixed"),
            F.count("*").alias("length"),
        )
        .filter("mixed")
    )
    return materialize(with_component.join(unresolved_values, "value"))


def _assign_cells(
    nodes: DataFrame, component: Column, cell_documents: int, materialize: Callable
) -> DataFrame:
    """Assign each node to a ``cell``. Each non-null ``component`` gets its own cells."""
    nodes = nodes.withColumn("group", F.struct("head", component.alias("settled")))
    slots = F.sum(F.ceil(F.col("n_shingles") / _SHINGLES_PER_SLOT))
    groups = materialize(
        nodes.groupBy("group").agg(F.ceil(slots / cell_documents).alias("parts"))
    )
    cell = F.col("group").withField("part", F.pmod(F.xxhash64("node"), F.col("parts")))
    return materialize(nodes.join(groups, "group").select("node", cell.alias("cell")))


def _assign_cells_by_component(
    unresolved: DataFrame, cell_documents: int, materialize: Callable
) -> DataFrame:
    """Assign cells, isolating each large component to avoid comparisons within it.

    Documents are bucketed by their longest posting list, so it spans as few cells as possible.
    """
    longest_list_key = F.max(F.struct("length", "value"))["value"].alias("head")
    nodes = materialize(
        unresolved.groupBy("node", "n_shingles", "component").agg(longest_list_key)
    )
    large_components = materialize(
        nodes.groupBy("component").count().filter(F.col("count") > cell_documents)
    )
    component = F.when(F.isnotnull("count"), F.col("component"))
    return _assign_cells(
        nodes.join(large_components, "component", "left"),
        component,
        cell_documents,
        materialize,
    )


def _build_tree_tiles(cells: DataFrame) -> DataFrame:
    """Pair each cell with its binary-tree parent (``part // 2``) in the same bucket."""
    parent = F.col("cell").withField("part", F.shiftright("cell.part", 1))
    return cells.select(F.array("cell", parent).alias("tile")).distinct()


def _build_shared_list_tiles(
    unresolved: DataFrame, cells: DataFrame, materialize: Callable
) -> DataFrame:
    """Pair cells that share a posting list, unless both belong to the same component.

    One cell of each pair comes from outside the list's most frequent component, so the number of
    tiles for a large cluster of near duplicates is linear in its cell count, not quadratic.
    """
    value_cells = materialize(
        unresolved.join(cells, "node").select("value", "cell").distinct()
    )
    main_components = materialize(
        value_cells.groupBy("value").agg(F.mode("cell.settled").alias("main"))
    )

    def is_different_or_null(left: str, right: str) -> Column:
        return F.coalesce(F.col(left) != F.col(right), F.lit(True))

    non_main_cells = value_cells.join(main_components, "value").filter(
        is_different_or_null("cell.settled", "main")
    )
    return (
        non_main_cells.join(value_cells.withColumnRenamed("cell", "other"), "value")
        .filter(is_different_or_null("cell.settled", "other.settled"))
        .select(F.sort_array(F.array("cell", "other")).alias("tile"))
        .distinct()
    )


def _verified_links(
    tiles: DataFrame, cells: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    return (
        tiles.select("tile", F.explode(F.array_distinct("tile")).alias("cell"))
        .join(cells, "cell")
        .join(sets, "node")
        .select("tile", "node", "shingles")
        .groupBy("tile")
        .applyInArrow(
            lambda tile: _link_tile(tile, similarity), "node long, parent long"
        )
    )


def _link_tile(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    tile = tile.sort_by("node")
    nodes = tile["node"].to_numpy()
    parents = nodes[find_component_roots(list(tile["shingles"].to_numpy()), similarity)]
    return pa.table(
        {"node": nodes[parents < nodes], "parent": parents[parents < nodes]}
    )
