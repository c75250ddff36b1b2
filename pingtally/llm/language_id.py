"""Word-based language identification with character n-gram backoff for out-of-vocabulary words.

A word known in any language is scored by its log frequency in each. Any other word gets the mean
score of its longest known n-grams, backing off from 4 characters to 1. Features unseen in a
language get a floor score below every observed value. The prediction is the language with the
highest total over the text's words. This is the HeLI method of Jauhiainen, Lindén and Jauhiainen
(2016).

Counts are computed in Spark over all training texts, and no words or n-grams are pruned.
``identify_languages`` supports models of any size by sending common words to the executors and
looking up the rest with joins. ``fit_language_identifier`` collects a small model to the driver, so
prediction needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pingtally.llm.corpus import language_word_counts
from pingtally.llm.language_model import _enable_shuffle_cleanup
from pingtally.llm.text import (
    LETTER_WORD,
    TokenizedTexts,
    code_points,
    extend_hash,
    hash_strings,
    segment_ids_from_bounds,
    to_struct_array,
    apply_text_udf,
)
from pingtally.models.shipping import register_pickle_by_value
from pingtally.operators.joins import broadcast_if_small
from pingtally.sinks.scratch import stored, working_tables

register_pickle_by_value(__name__)

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
MAX_MODEL_ENTRIES = 20_000_000
MAX_FREQUENCY_FLOOR = 1e-6

_TEXT_SCORES_SCHEMA = "struct<totals: array<double>, n_words: long, decided: boolean, rare: array<string>>"


@dataclass(frozen=True)
class LanguageIdentifier:
    """An in-memory HeLI model.

    ``gains`` maps each language to feature indices into ``keys`` and their gains, defined as
    log10(frequency / floor).
    """

    keys: np.ndarray
    gains: dict[str, tuple[np.ndarray, np.ndarray]]

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the predicted ``lang`` and a confidence ``score`` from 0 to 1.

        The result is ``und`` with score 0 if the text is null or has no letters, or if the model is
        empty. Ties go to the language with the most training words, then to the first by name.
        Texts are never truncated, and no other input affects the prediction.
        """
        return apply_text_udf(
            self._identify, "struct<lang: string, score: double>", text
        )

    def _identify(self, texts: pa.Array) -> pa.Array:
        words = TokenizedTexts(texts, LETTER_WORD)
        totals = self._totals(words, *self._evidence(pc.utf8_lower(words.vocabulary)))
        # Words in a text are not independent, so divide score margins by sqrt(word count).
        odds = 10 ** (
            (totals - totals.max(axis=0)) / np.sqrt(np.maximum(words.counts, 1))
        )
        is_identifiable = self._decided(texts)
        labels = pa.array([*self.gains, UNDETERMINED], texts.type)
        return to_struct_array(
            lang=labels.take(
                np.where(is_identifiable, totals.argmax(axis=0), len(self.gains))
            ),
            score=is_identifiable / odds.sum(axis=0),
        )

    def _read(self, texts: pa.Array) -> pa.Array:
        """Compute each text's ``totals`` over words in ``keys``, and list the rest in ``rare``."""
        words = TokenizedTexts(texts, LETTER_WORD)
        vocabulary = pc.utf8_lower(words.vocabulary)
        feature_idx = pd.Index(self.keys).get_indexer(hash_strings(vocabulary))
        totals = self._totals(
            words, np.flatnonzero(feature_idx >= 0), feature_idx[feature_idx >= 0]
        )
        rare_idx = np.flatnonzero(feature_idx[words.codes] < 0)
        rare_words = vocabulary.take(words.codes[rare_idx]).cast(texts.type)
        bounds = np.arange(len(texts) + 1) * len(totals)
        return to_struct_array(
            totals=pa.ListArray.from_arrays(bounds, totals.T.ravel()),
            n_words=words.counts,
            decided=self._decided(texts),
            rare=pa.ListArray.from_arrays(
                np.searchsorted(rare_idx, words.bounds), rare_words
            ),
        )

    def _decided(self, texts: pa.Array) -> np.ndarray:
        return pc.match_substring_regex(texts, r"\p{L}").to_numpy(False) & bool(
            self.gains
        )

    def _totals(
        self, words: TokenizedTexts, word_idx: np.ndarray, feature_idx: np.ndarray
    ) -> np.ndarray:
        """Average each word's feature gains, then sum them per language and text."""
        n_features = np.maximum(
            np.bincount(word_idx, minlength=len(words.vocabulary)), 1
        )
        totals = np.zeros((max(len(self.gains), 1), len(words.counts)))
        for total, (positions, gains) in zip(totals, self.gains.values()):
            feature_gains = np.bincount(positions, gains, len(self.keys))
            word_gains = (
                np.bincount(word_idx, feature_gains[feature_idx], len(n_features))
                / n_features
            )
            total += np.bincount(words.text_of, word_gains[words.codes], len(total))
        return totals

    def _evidence(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of word indices and the indices of their features in ``keys``."""
        index = pd.Index(self.keys)
        word_matches = index.get_indexer(hash_strings(vocabulary))
        words = [np.flatnonzero(word_matches >= 0)]
        features = [word_matches[word_matches >= 0]]
        unknown = np.flatnonzero(word_matches < 0)
        for length in range(MAX_NGRAM_LENGTH, 0, -1):
            word_idx, keys = _hash_character_ngrams(vocabulary.take(unknown), length)
            ngram_matches = index.get_indexer(keys)
            words.append(unknown[word_idx[ngram_matches >= 0]])
            features.append(ngram_matches[ngram_matches >= 0])
            unknown = np.delete(unknown, word_idx[ngram_matches >= 0])
        return np.concatenate(words), np.concatenate(features)


def fit_language_identifier(docs: DataFrame) -> LanguageIdentifier:
    """Train a model on ``text`` and ``lang``, tokenizing into lowercase runs of letters.

    Rows with no language or no words are skipped, duplicate rows count each time, and other columns
    are ignored. Raises ``ValueError`` if the model exceeds ``MAX_MODEL_ENTRIES``; use
    ``identify_languages`` for larger models.
    """
    with working_tables(docs.sparkSession) as materialize:
        return _collect_model(*_train_model_entries(docs, materialize))


def identify_languages(
    docs: DataFrame, training_docs: DataFrame, min_share: float = 2e-6
) -> DataFrame:
    """Train a model of any size and return ``doc_id``, ``lang`` and ``score`` for each document.

    Semantics match ``fit_language_identifier`` and ``identify``. Words with a relative frequency of
    at least ``min_share`` in any language are scored map-side and the rest with joins, so the
    threshold affects only performance. Rows with null or duplicate IDs are scored independently.
    """
    spark = docs.sparkSession
    with working_tables(spark) as materialize, _enable_shuffle_cleanup(spark):
        languages, entries = _train_model_entries(training_docs, materialize)
        is_common = (F.col("length") == 0) & (F.col("share") >= min_share)
        common_model = _collect_model(languages, entries.where(is_common))
        texts = materialize(
            docs.select(
                "doc_id",
                apply_text_udf(common_model._read, _TEXT_SCORES_SCHEMA, "text").alias(
                    "reading"
                ),
            )
            .select("doc_id", "reading.*")
            .withColumn("row", F.monotonically_increasing_id())
        )
        rare_words = texts.select("row", F.explode("rare").alias("word"))
        gains = _compute_word_gains(
            rare_words.select("word").distinct(), entries.where(~is_common), materialize
        )
        rare_totals = materialize(
            rare_words.select("row", _word_id())
            .join(broadcast_if_small(gains, _estimate_row_bytes()), "word_id")
            .select("row", F.inline("gains"))
            .groupBy("row", "language")
            .agg(F.sum("gain").alias("gain"))
            .groupBy("row")
            .agg(F.map_from_entries(_gain_list()).alias("gains"))
        )
        texts = texts.join(
            broadcast_if_small(rare_totals, _estimate_row_bytes()), "row", "left"
        )
        return stored(_predict_languages(texts, languages))


def _train_model_entries(
    docs: DataFrame, materialize: Callable
) -> tuple[list[str], DataFrame]:
    """Return the languages by descending word count, and one model entry per word or n-gram.

    Entries are keyed by ``length`` and ``key``. ``gains`` lists the index and gain of each language
    that has the feature, and ``share`` is its highest relative frequency in any language.
    """
    counts = materialize(
        language_word_counts(docs.where(F.col("lang").isNotNull()))
        .mapInArrow(_count_features, "lang string, length long, key long, n long")
        .groupBy("lang", "length", "key")
        .agg(F.sum("n").alias("n"))
    )
    totals = materialize(
        counts.groupBy("lang", "length").agg(F.sum("n").alias("total"))
    )
    ranked_languages = totals.where("length = 0").orderBy(F.desc("total"), "lang")
    languages = ranked_languages.toArrow()["lang"].to_pylist()
    language_idx = (
        F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")) - 1
    )
    # A feature seen once in the largest language must still score higher than an unseen feature.
    floor = F.least(
        F.lit(MAX_FREQUENCY_FLOOR),
        0.5 / F.max("total").over(Window.partitionBy("length")),
    )
    totals = totals.withColumns({"language": language_idx.cast("int"), "floor": floor})
    return languages, materialize(
        counts.join(
            broadcast_if_small(totals, 64 + F.octet_length("lang")), ["lang", "length"]
        )
        .withColumn("share", F.col("n") / F.col("total"))
        .withColumn("gain", _quantize_gain(F.log10(F.col("share") / F.col("floor"))))
        .groupBy("length", "key")
        .agg(_gain_list().alias("gains"), F.max("share").alias("share"))
    )


def _collect_model(languages: list[str], entries: DataFrame) -> LanguageIdentifier:
    entries = entries.select("key", F.inline("gains"))
    if entries.count() > MAX_MODEL_ENTRIES:
        raise ValueError(
            "the model is too large to send to the executors; "
            "use identify_languages, or raise its min_share"
        )
    table = entries.toArrow().sort_by([("language", "ascending"), ("key", "ascending")])
    keys, positions = np.unique(table["key"].to_numpy(), return_inverse=True)
    starts = np.searchsorted(table["language"].to_numpy(), np.arange(1, len(languages)))
    gains = zip(np.split(positions, starts), np.split(table["gain"].to_numpy(), starts))
    return LanguageIdentifier(keys, dict(zip(languages, gains)))


def _compute_word_gains(
    words: DataFrame, entries: DataFrame, materialize: Callable
) -> DataFrame:
    """Look up ``gains`` per ``word_id``, backing off to the mean of its longest known n-grams."""
    words = words.select("word", _word_id())
    matches = []
    for length in (0, *range(MAX_NGRAM_LENGTH, 0, -1)):
        if matches:
            words = words.join(
                broadcast_if_small(matches[-1].select("word_id")), "word_id", "anti"
            )
        words = materialize(words)
        if matches and words.isEmpty():
            break
        known_features = entries.where(F.col("length") == length).select("key", "gains")
        hits = (
            words.mapInArrow(
                partial(_extract_feature_batches, length), "word_id long, key long"
            )
            .join(broadcast_if_small(known_features, _estimate_row_bytes()), "key")
            .select("word_id", "gains")
        )
        matches.append(materialize(_mean_gains(hits) if length else hits))
    return reduce(DataFrame.union, matches)


def _mean_gains(hits: DataFrame) -> DataFrame:
    def average_gain(entry: Column) -> Column:
        return entry.withField("gain", _quantize_gain(entry["gain"] / F.col("pieces")))

    return (
        hits.select("word_id", F.posexplode("gains").alias("place", "one"))
        .groupBy("word_id", F.col("one.language").alias("language"))
        .agg(
            F.sum("one.gain").alias("gain"),
            F.count_if(F.col("place") == 0).alias("pieces"),
        )
        .groupBy("word_id")
        .agg(_gain_list().alias("gains"), F.sum("pieces").alias("pieces"))
        .select("word_id", F.transform("gains", average_gain).alias("gains"))
    )


def _predict_languages(texts: DataFrame, languages: list[str]) -> DataFrame:
    """Predict each text's language from its common-word ``totals`` and rare-word ``gains``."""

    def add_rare_gain(total: Column, language_idx: Column) -> Column:
        return total + F.coalesce(F.try_element_at("gains", language_idx), F.lit(0.0))

    def add_odds(acc: Column, total: Column) -> Column:
        return acc + F.pow(
            10.0, (total - F.col("best")) / F.sqrt(F.greatest("n_words", F.lit(1)))
        )

    labels = F.lit(languages).cast("array<string>")
    prediction = F.try_element_at(
        labels, F.array_position("totals", F.col("best")).cast("int")
    )
    score = 1 / F.aggregate("totals", F.lit(0.0), add_odds)
    return (
        texts.withColumn("totals", F.transform("totals", add_rare_gain))
        .withColumn("best", F.array_max("totals"))
        .select(
            "doc_id",
            F.when(F.col("decided"), prediction).otherwise(UNDETERMINED).alias("lang"),
            F.when(F.col("decided"), score).otherwise(0.0).alias("score"),
        )
    )


def _quantize_gain(gain: Column) -> Column:
    # Multiples of 2^-24 sum exactly in floating point, so row order cannot affect tie-breaking.
    return F.rint(gain * 2**24) / 2**24


def _gain_list() -> Column:
    return F.collect_list(F.struct("language", "gain"))


def _estimate_row_bytes() -> Column:
    return 64 + 32 * F.size("gains")


def _word_id() -> Column:
    return F.xxhash64("word").alias("word_id")


def _hash_character_ngrams(
    words: pa.Array, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash of each n-gram. Words are space-padded if ``length`` > 1."""
    points, bounds = code_points(words)
    if length > 1:
        points = np.insert(points, np.repeat(bounds, 2)[1:-1], ord(" "))
        bounds = bounds + 2 * np.arange(len(bounds))
    word_idx = segment_ids_from_bounds(bounds)
    starts = np.flatnonzero(np.arange(len(word_idx)) + length <= bounds[1:][word_idx])
    keys = np.full(len(starts), length)
    for offset in range(length):
        keys = extend_hash(keys, points[starts + offset])
    return word_idx[starts], keys


def _extract_features(words: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash whole words if ``length`` is 0, otherwise delegate to ``_hash_character_ngrams``."""
    if length == 0:
        return np.arange(len(words)), hash_strings(words)
    return _hash_character_ngrams(words, length)


def _extract_feature_batches(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        word_idx, keys = _extract_features(batch["word"], length)
        yield pa.record_batch({"word_id": batch["word_id"].take(word_idx), "key": keys})


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-language counts of hashed words (length 0) and their character n-grams."""
    for batch in batches:
        for length in range(MAX_NGRAM_LENGTH + 1):
            word_idx, keys = _extract_features(batch["word"], length)
            rows = pa.table(batch.select(["lang", "n"]).take(word_idx)).append_column(
                "key", [keys]
            )
            sums = rows.group_by(["lang", "key"], use_threads=False).aggregate(
                [("n", "sum")]
            )
            lengths = np.full(len(sums), length)
            yield from pa.table(
                {
                    "lang": sums["lang"],
                    "length": lengths,
                    "key": sums["key"],
                    "n": sums["n_sum"],
                }
            ).to_batches()
