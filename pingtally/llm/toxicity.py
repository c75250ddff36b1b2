"""Multiple-instance toxicity classifier: a document is toxic if any of its sentences is.

A sentence's score is a logistic function of its cues (selected word and word-prefix features). A
document's score is the noisy-OR of its sentence scores and a small leak probability. Labels are
document-level, so training maximizes their likelihood and attributes toxicity to the sentences that
best explain them. Sentences without cues score 0, so long benign texts do not accumulate toxicity.

Spark counts all features by label and selects those associated with the toxic class as cues. It
then filters each example to the few sentences that contain cues, and only those are used to fit.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pingtally.llm.corpus import sample_labelled_documents
from pingtally.llm.fitting import optimize_with_adam, sigmoid
from pingtally.llm.text import (
    ALPHANUMERIC_WORD,
    TokenizedTexts,
    character_offsets,
    extend_hash,
    hash_strings,
    map_chunks,
    to_struct_array,
    apply_text_udf,
    utf8_bytes,
)
from pingtally.models.shipping import register_pickle_by_value
from pingtally.sinks.scratch import working_tables

register_pickle_by_value(__name__)

_STEM_LENGTHS = (4, 5, 7)
_MIN_LIFT = 4
_STEPS, _RATE = 400, 0.2
_SENTENCE_BIAS = -6.0

# A cue's L1 penalty is this value divided by its squared support (toxic examples containing it).
# With so many features, some rare ones correlate with the toxic label by chance.
_FEATURE_PENALTY = 12.0

_PREDICTION_SCHEMA = """struct<score: double, n_sentences: long,
    offending: array<struct<start: long, end: long, score: double>>>"""


class Sentences:
    """A chunk of texts split into sentences at line feeds and at . ! or ? followed by a space."""

    def __init__(self, texts: pa.Array):
        self.words = TokenizedTexts(texts, ALPHANUMERIC_WORD)
        self.data, self.text_starts = utf8_bytes(texts)
        space_offsets = np.flatnonzero(self.data[1:] <= ord(" ")) + 1
        follows_terminator = np.isin(self.data[space_offsets - 1], list(b".!?"))
        ends = space_offsets[
            follows_terminator | (self.data[space_offsets] == ord("\n"))
        ]
        ends = np.sort(np.append(ends, self.text_starts))
        is_sentence_start = np.zeros(len(self.words.codes) + 1, bool)
        is_sentence_start[np.searchsorted(self.words.starts, ends)] = True
        self.sentence_of = np.cumsum(is_sentence_start[:-1]) - 1
        self.text_of = self.words.text_of[is_sentence_start[:-1]]
        self.starts = self.words.starts[is_sentence_start[:-1]]
        self.ends = ends[np.searchsorted(ends, self.starts, "right")]

    def features(self) -> list[np.ndarray]:
        """Return the vocabulary's feature hashes, with one array per feature type."""
        words = pc.utf8_lower(self.words.vocabulary)
        stems = (pc.utf8_slice_codeunits(words, 0, length) for length in _STEM_LENGTHS)
        encoded = [strings.dictionary_encode() for strings in (words, *stems)]
        return [
            extend_hash(hash_strings(strings.dictionary), feature_type)[
                strings.indices.to_numpy()
            ]
            for feature_type, strings in enumerate(encoded)
        ]

    def with_cues(self, cues: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (sentence index, index in ``cues``) pairs of all feature matches."""
        cue_lookup, pairs = pd.Index(cues), []
        for feature_hashes in self.features():
            cue_ids = cue_lookup.get_indexer(feature_hashes)[self.words.codes]
            pairs.append(self.sentence_of[cue_ids >= 0] << 32 | cue_ids[cue_ids >= 0])
        unique_pairs = np.unique(np.concatenate(pairs))
        return unique_pairs >> 32, unique_pairs & 0xFFFFFFFF

    def spans(self, sentence_ids: np.ndarray) -> dict[str, np.ndarray]:
        """Return the start and end code point offsets of each given sentence within its text."""
        byte_offsets = [
            self.text_starts[self.text_of[sentence_ids]],
            self.starts[sentence_ids],
            self.ends[sentence_ids],
        ]
        text_start, start, end = character_offsets(self.data, np.array(byte_offsets))
        return {"start": start - text_start, "end": end - text_start}


@dataclass(frozen=True)
class ToxicityModel:
    cues: np.ndarray
    weights: np.ndarray
    leak_logit: float

    def assess(self, text: Column | str, threshold: float = 0.3) -> Column:
        """Return a struct of the text's ``score``, ``n_sentences`` and ``offending`` sentences.

        Offending sentences score at least ``threshold``. Each has a ``score`` and a span from
        ``start`` to ``end`` (exclusive) in code points. Null or empty text has no sentences and
        scores the leak probability. Texts are never truncated, and each is scored independently of
        other rows.
        """
        return apply_text_udf(
            partial(self._assess, threshold), _PREDICTION_SCHEMA, text
        )

    def _assess(self, threshold: float, texts: pa.Array) -> pa.Array:
        sentences = Sentences(texts)
        sentence_ids, cue_ids = sentences.with_cues(self.cues)
        candidate_ids, inverse = np.unique(sentence_ids, return_inverse=True)
        logits = _SENTENCE_BIAS + np.bincount(inverse, self.weights[cue_ids])
        text_ids = sentences.text_of[candidate_ids]
        hazards = _compute_hazards(logits, text_ids, self.leak_logit, len(texts))
        is_offending = sigmoid(logits) >= threshold
        return to_struct_array(
            score=-np.expm1(-hazards),
            n_sentences=np.bincount(sentences.text_of, minlength=len(texts)),
            offending=pa.ListArray.from_arrays(
                np.searchsorted(
                    text_ids[is_offending], np.arange(len(texts) + 1)
                ).astype(np.int32),
                to_struct_array(
                    **sentences.spans(candidate_ids[is_offending]),
                    score=sigmoid(logits[is_offending]),
                ),
            ),
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    max_cues: int = 20_000,
) -> ToxicityModel:
    """Fit a model to ``labels`` (``doc_id``, ``label``) using at most ``max_examples`` documents.

    Null and unmatched labels are ignored, null texts are treated as empty, and duplicate rows and
    documents count once. Ties between cues are broken by hash. With no training examples, the model
    has no cues and every text scores the leak prior of 0.1. Other columns are ignored.
    """
    with working_tables(docs.sparkSession) as materialize:
        examples = materialize(sample_labelled_documents(docs, labels, max_examples))
        cues, support = _select_features(examples, max_cues)
        bags = map_chunks(
            examples.withColumn("draw", F.xxhash64("text")),
            partial(_build_feature_bags, cues),
            "draw long, label double, sentences array<int>, cues array<int>",
        ).toArrow()
    return _fit(cues, _FEATURE_PENALTY / support**2, bags.sort_by("draw"))


def _select_features(examples: DataFrame, max_cues: int) -> list[np.ndarray]:
    """Return the features with high lift in toxic examples, and their support in those examples."""
    n_toxic, n_total = examples.agg(F.sum("label"), F.count("*")).fillna(0).first()
    toxic_rate = F.col("toxic") / (n_toxic + 1)
    clean_rate = (F.col("n") - F.col("toxic") + 0.5) / (n_total - n_toxic + 1)
    selected = (
        map_chunks(examples, _count_features, "feature long, toxic double, n long")
        .groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
        .where((F.col("toxic") >= 2) & (toxic_rate >= _MIN_LIFT * clean_rate))
        .orderBy(
            F.desc(F.round(toxic_rate * F.log(toxic_rate / clean_rate), 9)), "feature"
        )
        .limit(max_cues)
    )
    return [
        column.to_numpy()
        for column in selected.select("feature", "toxic").toArrow().columns
    ]


def _count_features(chunk: pa.RecordBatch) -> dict:
    sentences = Sentences(chunk["text"])
    labels = chunk["label"].to_numpy()
    words, counts = sentences.words, []
    for feature_hashes in sentences.features():
        feature_codes, unique_hashes = pd.factorize(feature_hashes)
        pairs = pd.unique(words.text_of << 32 | feature_codes[words.codes])
        text_ids = pairs >> 32
        feature_ids = pairs & 0xFFFFFFFF
        counts.append(
            (
                unique_hashes,
                np.bincount(feature_ids, labels[text_ids]).astype(float),
                np.bincount(feature_ids),
            )
        )
    return dict(zip(("feature", "toxic", "n"), map(np.concatenate, zip(*counts))))


def _build_feature_bags(cues: np.ndarray, chunk: pa.RecordBatch) -> dict:
    sentences = Sentences(chunk["text"])
    sentence_ids, cue_ids = sentences.with_cues(cues)
    bag_ids = sentences.text_of[sentence_ids]
    offsets = np.searchsorted(bag_ids, np.arange(len(chunk) + 1)).astype(np.int32)
    return {
        "draw": chunk["draw"],
        "label": chunk["label"],
        "sentences": pa.ListArray.from_arrays(offsets, sentence_ids.astype(np.int32)),
        "cues": pa.ListArray.from_arrays(offsets, cue_ids.astype(np.int32)),
    }


def _compute_hazards(
    logits: np.ndarray, text_ids: np.ndarray, leak_logit, n_texts: int
) -> np.ndarray:
    """Return each text's negative log probability of being non-toxic under the leaky noisy-OR."""
    return np.bincount(text_ids, np.logaddexp(0, logits), n_texts) + np.logaddexp(
        0, leak_logit
    )


def _fit(cues: np.ndarray, penalties: np.ndarray, bags: pa.Table) -> ToxicityModel:
    """Maximize the L1-penalized log-likelihood of the labels, with non-negative weights."""
    labels = bags["label"].to_numpy()
    cue_ids, sentence_ids = (
        pc.list_flatten(bags[name]).to_numpy() for name in ("cues", "sentences")
    )
    bag_ids = np.repeat(
        np.arange(len(labels)), pc.list_value_length(bags["cues"]).to_numpy()
    )
    sentence_keys, inverse = np.unique(
        bag_ids << 32 | sentence_ids, return_inverse=True
    )
    sentence_bag_ids = sentence_keys >> 32
    sqrt_weights = np.ones(len(cues))
    leak_logit = np.array([-3.0])

    def compute_gradients() -> tuple[np.ndarray, np.ndarray]:
        logits = _SENTENCE_BIAS + np.bincount(inverse, (sqrt_weights**2)[cue_ids])
        scores = -np.expm1(
            -_compute_hazards(logits, sentence_bag_ids, leak_logit, len(labels))
        )
        hazard_grad = 1 - labels / scores
        weight_grad = np.bincount(
            cue_ids,
            (hazard_grad[sentence_bag_ids] * sigmoid(logits))[inverse],
            len(cues),
        )
        # A pseudo-example with no cues and a soft label of 0.1 keeps the leak logit finite.
        leak_grad = (hazard_grad.sum() + 1) * sigmoid(leak_logit) - 0.1
        return 2 * sqrt_weights * (weight_grad + penalties), leak_grad

    optimize_with_adam((sqrt_weights, leak_logit), compute_gradients, _STEPS, _RATE)
    is_active = sqrt_weights**2 > 0.01
    return ToxicityModel(
        cues[is_active], sqrt_weights[is_active] ** 2, float(leak_logit[0])
    )
