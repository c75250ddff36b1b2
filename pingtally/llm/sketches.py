"""Shingle sets and bottom-k sketches for the documents within a single task."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from pingtally.llm.text import TokenizedTexts, extend_hash, hash_strings
from pingtally.models.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_MATRIX_COLUMNS = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and sketch parameters for near-duplicate detection.

    ``miss_chance`` bounds the false-negative probability for a pair exactly at the threshold.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    sketch_size: int = 64
    miss_chance: float = 1e-9

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.slack >= self.sketch_size:
            raise ValueError(
                "the threshold must be in (0, 1], and a low one needs larger sketches"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, to avoid rounding errors at the boundary."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    @property
    def slack(self) -> int:
        """The maximum number of sketch values a near duplicate may lack (binomial tail bound)."""
        size, tail_prob = self.sketch_size, 0.0
        for n_missing in range(size, 0, -1):
            prob = (1 - self.threshold) ** n_missing * self.threshold ** (
                size - n_missing
            )
            tail_prob += math.comb(size, n_missing) * prob
            if tail_prob > self.miss_chance:
                return n_missing
        return 0


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order; the first k form its sketch.

    A text shorter than one shingle yields a single shingle, and a text with no words yields none.
    """
    tokens = TokenizedTexts(texts)
    hashes = np.pad(hash_strings(tokens.vocabulary)[tokens.codes], (0, shingle_words))
    remaining = tokens.bounds[1:][tokens.text_of] - np.arange(len(tokens.codes))
    shingles = np.zeros(len(remaining), np.int64)
    for offset in range(shingle_words):
        shingles = extend_hash(
            shingles, hashes[offset : offset + len(remaining)] * (remaining > offset)
        )
    sizes = np.maximum(tokens.counts - shingle_words + 1, tokens.counts > 0)
    return [
        _sorted_unique(shingles[start : start + size])
        for start, size in zip(tokens.bounds, sizes)
    ]


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def find_component_roots(
    sets: list[np.ndarray], similarity: SimilarityConfig
) -> np.ndarray:
    """Return the smallest index in each set's connected component, using verified edges.

    Intended for a few hundred sets at a time.
    """
    k = similarity.sketch_size
    overlap = _intersection_sizes([values[:k] for values in sets])
    adjacency = overlap * k >= (k - similarity.slack) * _union_sketch_sizes(
        sets, overlap, k
    )

    candidates = np.flatnonzero(adjacency.sum(axis=1) > 1)
    if len(candidates):
        intersection = _intersection_sizes(
            [sets[candidate] for candidate in candidates]
        )
        union = (
            np.add.outer(intersection.diagonal(), intersection.diagonal())
            - intersection
        )
        numerator, denominator = similarity.ratio
        adjacency[np.ix_(candidates, candidates)] &= (
            intersection * denominator >= union * numerator
        )

    roots = np.arange(len(sets))
    while not np.array_equal(
        roots, min_roots := np.where(adjacency, roots, len(sets)).min(axis=1)
    ):
        roots = min_roots[min_roots]
    return roots


def _union_sketch_sizes(
    sets: list[np.ndarray], overlap: np.ndarray, k: int
) -> np.ndarray:
    """Count the values in each pair's union, up to the lower of the two sketch cutoffs.

    Both sketches are complete up to that cutoff, so those values form a bottom sketch of the union.
    The fraction of them present in both sets estimates the Jaccard similarity.
    """
    max_hash = np.iinfo(np.int64).max
    cutoffs = np.array(
        [values[k - 1] if len(values) > k else max_hash for values in sets]
    )
    counts = np.array(
        [np.searchsorted(values[:k], cutoffs, "right") for values in sets]
    )
    return counts + counts.T - overlap


def _intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Compute all pairwise intersection sizes using an inverted index of the shared values."""
    sizes = [len(values) for values in sets]
    values = np.concatenate(sets)
    sort_order = np.argsort(values)
    _, lengths = np.unique(values[sort_order], return_counts=True)
    set_ids = np.repeat(np.arange(len(sets)), sizes)[sort_order][
        np.repeat(lengths > 1, lengths)
    ]
    lengths = lengths[lengths > 1]
    value_ids = np.repeat(np.arange(len(lengths)), lengths)
    counts = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, len(lengths), _MATRIX_COLUMNS):
        block = slice(*np.searchsorted(value_ids, [start, start + _MATRIX_COLUMNS]))
        incidence = np.zeros(
            (len(sets), min(_MATRIX_COLUMNS, len(lengths) - start)), np.float32
        )
        incidence[set_ids[block], value_ids[block] - start] = 1
        counts += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(counts, sizes)
    return counts
