"""Quality classifier: a temperature-scaled two-layer MLP over pooled random-indexing vectors.

Spark builds and pools the word vectors. The network is trained only on the pooled vectors of a
bounded sample. Scoring is a column expression and needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pingtally.llm.corpus import sample_labelled_documents
from pingtally.llm.fitting import optimize_with_adam, sigmoid
from pingtally.llm.random_indexing import (
    DIMENSIONS,
    WordContexts,
    fit_word_contexts,
    mean_pool_vectors,
)
from pingtally.llm.text import apply_text_udf
from pingtally.models.shipping import register_pickle_by_value
from pingtally.sinks.scratch import working_tables

register_pickle_by_value(__name__)

_HIDDEN_UNITS = 32
_STEPS = 1500
_BATCH_ROWS = 256
_RATE = 0.01
_WEIGHT_DECAY = 3e-4
_CALIBRATION_STRIDE = 5


class Network(NamedTuple):
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray

    def hidden(self, vectors: np.ndarray) -> np.ndarray:
        return np.maximum(vectors @ self.hidden_weights + self.hidden_bias, 0)

    def logits(self, vectors: np.ndarray) -> np.ndarray:
        return self.hidden(vectors) @ self.output_weights + self.output_bias


@dataclass(frozen=True)
class QualityClassifier:
    contexts: WordContexts
    network: Network
    temperature: float

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1. Null and empty texts are scored as the zero vector.

        Texts are never truncated, and each score depends only on its own text.
        """

        def predict_proba(texts: pa.Array) -> pa.Array:
            logits = self.network.logits(mean_pool_vectors(self.contexts, texts))
            return pa.array(sigmoid(logits / self.temperature))

        return apply_text_udf(predict_proba, "double", text)


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_words: int = 20_000,
) -> QualityClassifier:
    """Fit a classifier to ``labels`` (``doc_id``, ``label``) on up to ``max_examples`` documents.

    A fifth of the examples is held out for temperature calibration. Null labels and labels without
    a document are ignored, null texts are treated as empty, and duplicate rows and texts count
    once. With no examples, every text scores 0.5. Other columns are ignored.
    """
    with working_tables(docs.sparkSession) as materialize:
        examples = materialize(sample_labelled_documents(docs, labels, max_examples))
        contexts = fit_word_contexts(examples, max_words)

        def embed_texts(texts: pa.Array) -> pa.Array:
            return pa.array(
                list(mean_pool_vectors(contexts, texts)), pa.list_(pa.float64())
            )

        table = examples.select(
            F.xxhash64("text").alias("draw"),
            "label",
            apply_text_udf(embed_texts, "array<double>", "text").alias("vector"),
        ).toArrow()
    table = table.sort_by("draw")
    vectors = (
        table["vector"].combine_chunks().flatten().to_numpy().reshape(-1, DIMENSIONS)
    )
    targets = table["label"].to_numpy()
    is_calibration = (
        np.arange(len(targets)) % _CALIBRATION_STRIDE == _CALIBRATION_STRIDE - 1
    )
    network = train_network(vectors[~is_calibration], targets[~is_calibration])
    temperature = fit_temperature(
        network.logits(vectors[is_calibration]), targets[is_calibration]
    )
    return QualityClassifier(contexts, network, temperature)


def train_network(vectors: np.ndarray, targets: np.ndarray) -> Network:
    """Train the network with cross-entropy loss and weight decay, using a fixed seed."""
    rng = np.random.default_rng(0)
    initial_weights = rng.normal(0, DIMENSIONS**-0.5, (vectors.shape[1], _HIDDEN_UNITS))
    network = Network(
        initial_weights, np.zeros(_HIDDEN_UNITS), np.zeros(_HIDDEN_UNITS), np.zeros(1)
    )

    def compute_gradients() -> Network:
        batch_idx = rng.integers(len(targets), size=_BATCH_ROWS)
        hidden = network.hidden(vectors[batch_idx])
        logits = hidden @ network.output_weights + network.output_bias
        logit_grads = (sigmoid(logits) - targets[batch_idx]) / _BATCH_ROWS
        hidden_grads = np.outer(logit_grads, network.output_weights) * (hidden > 0)
        return Network(
            vectors[batch_idx].T @ hidden_grads
            + _WEIGHT_DECAY * network.hidden_weights,
            hidden_grads.sum(axis=0),
            hidden.T @ logit_grads + _WEIGHT_DECAY * network.output_weights,
            logit_grads.sum(keepdims=True),
        )

    optimize_with_adam(network, compute_gradients, _STEPS if len(targets) else 0, _RATE)
    return network


def fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Return the temperature with the lowest log loss, or 1 if the logits are empty or all zero.

    As in Platt scaling, the targets are smoothed with one pseudo-example per class, so a perfectly
    classified sample does not lead to unbounded confidence.
    """
    if not logits.any():
        return 1.0
    n_pos, n_neg = targets.sum(), (1 - targets).sum()
    smoothed = targets * (n_pos + 1) / (n_pos + 2) + (1 - targets) / (n_neg + 2)
    temperatures = np.geomspace(0.25, 4, 81)
    scaled = logits / temperatures[:, None]
    return float(
        temperatures[(np.logaddexp(0, scaled) - smoothed * scaled).sum(axis=1).argmin()]
    )
