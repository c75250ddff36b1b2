"""Cluster clients with failures into a few typical failure profiles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingtally.functions.component_sets import BITS, names
from pingtally.models.shipping import register_pickle_by_value
from pingtally.operators.clients import (
    count_clients_by_failure_mask,
    get_clients_with_failures,
)

register_pickle_by_value(__name__)

_RANDOM_STARTS = 20


def cluster_clients(pings: DataFrame, n_clusters: int = 6) -> DataFrame:
    """Return the failed components and k-means ``cluster`` of each client with failures.

    Cluster 0 is the largest. Clients with identical failures form one weighted point. There are
    always fewer than 2^11 points, so one task clusters them and the assignments are broadcast.
    """

    def assign_clusters(profiles: pa.Table) -> pa.Table:
        return _fit_best_clustering(profiles, n_clusters)

    clients = get_clients_with_failures(pings)
    failed_components = F.array_join(names("failed"), ",")
    assignments = (
        count_clients_by_failure_mask(clients)
        .withColumn("failed_components", failed_components)
        .groupBy()
        .applyInArrow(
            assign_clusters, "failed int, failed_components string, cluster int"
        )
    )
    return clients.join(F.broadcast(assignments), "failed", "left").drop("failed")


def _fit_best_clustering(profiles: pa.Table, n_clusters: int) -> pa.Table:
    """Return the best of several k-means runs, seeding the first with the most common profiles."""
    profiles = profiles.sort_by(
        [("clients", "descending"), ("failed_components", "ascending")]
    )
    points = (profiles["failed"].to_numpy()[:, None] & list(BITS.values()) > 0).astype(
        float
    )
    weights = profiles["clients"].to_numpy().astype(float)
    k = min(n_clusters, len(points))

    rng = np.random.default_rng(0)
    init_indices = [np.arange(k)] + [
        rng.choice(len(points), k, replace=False, p=weights / weights.sum())
        for _ in range(_RANDOM_STARTS)
    ]
    _, labels = min(
        (_k_means(points, weights, points[idx]) for idx in init_indices),
        key=lambda run: run[0],
    )
    clusters_by_size = np.argsort(-np.bincount(labels, weights, k), kind="stable")
    cluster_ids = np.argsort(clusters_by_size)[labels]
    return profiles.drop_columns("clients").append_column(
        "cluster", pa.array(cluster_ids, pa.int32())
    )


def _k_means(
    points: np.ndarray, weights: np.ndarray, centroids: np.ndarray
) -> tuple[float, np.ndarray]:
    """Run Lloyd's algorithm until the weighted sum of squared distances stops decreasing."""
    best_cost = np.inf
    while True:
        distances = ((points[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)
        labels = distances.argmin(axis=1)
        cost = float(weights @ distances.min(axis=1))
        if cost >= best_cost:
            return cost, labels
        best_cost = cost
        for label in np.unique(labels):
            in_cluster = labels == label
            centroids[label] = np.average(
                points[in_cluster], axis=0, weights=weights[in_cluster]
            )
