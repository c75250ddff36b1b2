"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(
    links: DataFrame, materialize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Find connected components, given edges from a ``node`` to a smaller ``parent``.

    The result maps each node to the smallest node in its component, which has no row of its own.
    The iteration count is logarithmic in component size, and each iteration uses min aggregations
    and joins. ``materialize`` truncates the lineage and lets adaptive query execution split skewed
    joins on high-degree nodes, which it cannot do while the other side is still being aggregated.
    """
    links = materialize(links.select("node", "parent").distinct())
    while not _all_stars(links):
        links = materialize(_small_star(_large_star(links, materialize), materialize))
    return links


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    forward_edges = links.select("node", F.col("parent").alias("neighbour"))
    return forward_edges.union(links.select("parent", "node"))


def _all_stars(links: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has degree 1."""
    return (
        _symmetrize_edges(links)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("neighbour").alias("least"))
        .filter((F.col("degree") > 1) & (F.col("least") < F.col("node")))
        .count()
    ) == 0


def _large_star(links: DataFrame, materialize: Callable) -> DataFrame:
    """Link each node's larger neighbours to the smallest among itself and its neighbours."""
    min_parents = links.groupBy(F.col("node").alias("parent")).agg(
        F.min("parent").alias("least")
    )
    return links.join(materialize(min_parents), "parent", "left").select(
        "node", F.coalesce("least", "parent").alias("parent")
    )


def _small_star(links: DataFrame, materialize: Callable) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    min_parents = materialize(links.groupBy("node").agg(F.min("parent").alias("least")))
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    return (
        links.join(min_parents, "node")
        .select(child, "least")
        .toDF("node", "parent")
        .distinct()
    )
