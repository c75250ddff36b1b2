"""Random-indexing word vectors, mean-pooled per text.

Each hash maps to a sparse index vector with a few +1 and -1 entries at hash-derived positions.
A word vector has two parts. The context part sums the index vectors of the word's neighbours in the
training texts. The form part sums the index vectors of its spelling and recency features, so
out-of-vocabulary words also get a vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingtally.llm.text import (
    TokenizedTexts,
    character_classes,
    code_points,
    extend_hash,
    hash_strings,
    histograms,
    map_chunks,
)
from pingtally.models.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

CONTEXT_DIMENSIONS = 32
FORM_DIMENSIONS = 96
DIMENSIONS = CONTEXT_DIMENSIONS + FORM_DIMENSIONS

_NONZEROS = 4
_POOLING_BATCH_SIZE = 1 << 16


class WordContexts(NamedTuple):
    """Vocabulary word hashes and their context vectors."""

    keys: np.ndarray
    vectors: np.ndarray


def fit_word_contexts(texts: DataFrame, max_words: int) -> WordContexts:
    """Fit centred, L2-normalized context vectors for the ``max_words`` most frequent words."""
    texts = texts.select("text")
    keys = (
        map_chunks(texts, _count_words, "key long, n long")
        .groupBy("key")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") > 1)
        .orderBy(F.desc("n"), "key")
        .limit(max_words)
        .toArrow()["key"]
        .to_numpy()
    )
    sum_exprs = [
        F.sum(F.col("sums")[dimension]) for dimension in range(CONTEXT_DIMENSIONS)
    ]
    sums = (
        map_chunks(
            texts, partial(_sum_neighbours, keys), "word long, sums array<double>"
        )
        .groupBy("word")
        .agg(*sum_exprs)
        .toArrow()
    )
    vectors = np.zeros((len(keys), CONTEXT_DIMENSIONS))
    vectors[sums["word"].to_numpy()] = np.transpose(
        [column.to_numpy() for column in sums.columns[1:]]
    )
    vectors = _l2_normalize(vectors)
    centred = _l2_normalize(vectors - vectors.sum(axis=0) / max(len(keys), 1))
    return WordContexts(keys, centred.astype(np.float32))


def mean_pool_vectors(contexts: WordContexts, texts: pa.Array) -> np.ndarray:
    """Return each text's mean word vector, or the zero vector if it has no words."""
    tokens = TokenizedTexts(texts, lower=False)
    vocab_ids = pd.Index(contexts.keys).get_indexer(hash_strings(tokens.vocabulary))[
        tokens.codes
    ]
    context_sums = np.zeros((len(texts), CONTEXT_DIMENSIONS))
    for i, ids in enumerate(np.split(vocab_ids, tokens.bounds[1:-1])):
        ids = ids[ids >= 0]
        for start in range(0, len(ids), _POOLING_BATCH_SIZE):
            context_sums[i] += contexts.vectors[
                ids[start : start + _POOLING_BATCH_SIZE]
            ].sum(axis=0)

    form_sums = np.zeros((len(texts), FORM_DIMENSIONS))
    for feature_id, feature in enumerate(_extract_word_form_features(tokens), start=1):
        values = np.arange(feature.max(initial=0) + 1)
        projection = index_vectors(
            extend_hash(np.full(len(values), feature_id), values), FORM_DIMENSIONS
        )
        form_sums += (
            histograms(tokens.text_of, feature, (len(texts), len(values))) @ projection
        )
    return np.hstack([context_sums, form_sums]) / np.maximum(tokens.counts, 1)[:, None]


def index_vectors(keys: np.ndarray, dimensions: int) -> np.ndarray:
    vectors = np.zeros((len(keys), dimensions))
    for positions, signs in _index_entries(keys, dimensions):
        vectors[np.arange(len(keys)), positions] += signs
    return vectors


def _index_entries(
    keys: np.ndarray, dimensions: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for seed in range(_NONZEROS):
        hashes = extend_hash(keys, seed)
        yield hashes % dimensions, np.where(hashes < 0, -1.0, 1.0)


def _extract_word_form_features(tokens: TokenizedTexts) -> Iterator[np.ndarray]:
    """Yield per-token features: character class bitmask, last character class, length, recency."""
    points, offsets = code_points(tokens.vocabulary)
    classes = character_classes(points).astype(np.int64)
    yield np.bitwise_or.reduceat(1 << classes, offsets[:-1])[tokens.codes]
    yield classes[offsets[1:] - 1][tokens.codes]
    yield np.minimum(np.diff(offsets), 16)[tokens.codes]

    positions = (
        np.sort(tokens.codes.astype(np.int64) << 32 | np.arange(len(tokens.codes)))
        & 0xFFFFFFFF
    )
    previous, current = positions[:-1], positions[1:]
    is_repeat = (np.diff(tokens.codes[positions]) == 0) & (
        np.diff(tokens.text_of[positions]) == 0
    )
    recency = np.zeros(len(positions), np.int64)
    recency[current[is_repeat]] = 1 + np.minimum(
        np.log2(current[is_repeat] - previous[is_repeat]), 7
    )
    yield recency


def _count_words(chunk: pa.RecordBatch) -> dict:
    tokens = TokenizedTexts(chunk["text"], lower=False)
    return {"key": hash_strings(tokens.vocabulary), "n": np.bincount(tokens.codes)}


def _sum_neighbours(keys: np.ndarray, chunk: pa.RecordBatch) -> dict:
    tokens = TokenizedTexts(chunk["text"], lower=False)
    hashes = hash_strings(tokens.vocabulary)
    left_idx = np.flatnonzero(np.diff(tokens.text_of) == 0)
    centre_ids = pd.Index(keys).get_indexer(hashes)[
        tokens.codes[np.append(left_idx, left_idx + 1)]
    ]
    neighbour_codes = tokens.codes[np.append(left_idx + 1, left_idx)][centre_ids >= 0]
    unique_ids, rows = np.unique(centre_ids[centre_ids >= 0], return_inverse=True)
    sums = np.zeros(len(unique_ids) * CONTEXT_DIMENSIONS)
    for positions, signs in _index_entries(hashes, CONTEXT_DIMENSIONS):
        flat_idx = rows * CONTEXT_DIMENSIONS + positions[neighbour_codes]
        sums += np.bincount(flat_idx, signs[neighbour_codes], len(sums))
    offsets = np.arange(len(unique_ids) + 1, dtype=np.int32) * CONTEXT_DIMENSIONS
    return {"word": unique_ids, "sums": pa.ListArray.from_arrays(offsets, sums)}


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
