"""Distributed solver for sparse linear systems with one DataFrame row per unknown."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_RESTART_INTERVAL = 40


class NotConverged(RuntimeError):
    """Raised when the residual still exceeds the tolerance after the maximum number of passes."""


def solve_fixed_point(
    constants: DataFrame,
    terms: DataFrame,
    materialize: Callable[[DataFrame], DataFrame],
    tolerance: float,
    max_passes: int,
) -> DataFrame:
    """Solve ``value = constant + sum(terms)`` for each ``unknown``.

    Each term adds ``factor`` times the ``other`` unknown to the equation for ``unknown``. Uses
    restarted GMRES (Saad and Schultz, 1986). A pass is one join and one aggregation, and only inner
    products are collected. An unknown with no direct or transitive dependency on a nonzero constant
    is exactly 0. ``materialize`` truncates the lineage between passes.
    """
    vectors = constants.withColumn("value", F.lit(0.0))
    passes = 0
    while True:
        vectors = materialize(
            _apply_linear_operator(vectors.drop("basis"), terms, F.col("value"))
        )
        residual = F.col("constant") - F.col("image")
        if (residual_norm := _norm(vectors, residual)) <= tolerance:
            return vectors.select("unknown", "value")
        if passes >= max_passes:
            raise NotConverged(
                f"the residual is still {residual_norm:.3g} after {passes} passes"
            )

        vectors = vectors.withColumn("basis", F.array(residual / residual_norm))
        hessenberg = np.zeros((_RESTART_INTERVAL + 1, _RESTART_INTERVAL))
        for basis_size in range(1, min(_RESTART_INTERVAL, max_passes - passes) + 1):
            vectors = materialize(
                _apply_linear_operator(vectors, terms, F.col("basis")[basis_size - 1])
            )
            inner_products = (
                F.sum(F.col("image") * F.col("basis")[i]) for i in range(basis_size)
            )
            projections = list(vectors.agg(*inner_products).first())
            orthogonal = F.col("image") - _linear_combination(projections)
            hessenberg[: basis_size + 1, basis_size - 1] = [
                *projections,
                orthogonal_norm := _norm(vectors, orthogonal),
            ]
            submatrix = hessenberg[: basis_size + 1, :basis_size]
            rhs = residual_norm * np.eye(basis_size + 1)[0]
            coeffs = np.linalg.lstsq(submatrix, rhs)[0]
            if (
                not orthogonal_norm
                or np.linalg.norm(submatrix @ coeffs - rhs) <= tolerance / 2
            ):
                break
            vectors = vectors.withColumn(
                "basis", F.array_append("basis", orthogonal / orthogonal_norm)
            )
        vectors = vectors.withColumn(
            "value", F.col("value") + _linear_combination(coeffs.tolist())
        )
        passes += basis_size


def _apply_linear_operator(
    vectors: DataFrame, terms: DataFrame, vector: Column
) -> DataFrame:
    """Add an ``image`` column holding ``(I - A) @ vector``, where ``terms`` defines matrix A."""
    term_sums = (
        terms.join(
            vectors.select(F.col("unknown").alias("other"), vector.alias("entry")),
            "other",
        )
        .groupBy("unknown")
        .agg(F.sum(F.col("factor") * F.col("entry")).alias("sum"))
    )
    joined = vectors.join(term_sums, "unknown", "left")
    return joined.withColumn("image", vector - F.zeroifnull("sum")).drop("sum")


def _linear_combination(weights: list[float]) -> Column:
    terms = F.transform(F.lit(weights), lambda weight, i: weight * F.col("basis")[i])
    return F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)


def _norm(vectors: DataFrame, vector: Column) -> float:
    return vectors.agg(F.sqrt(F.sum(vector * vector))).first()[0] or 0.0
