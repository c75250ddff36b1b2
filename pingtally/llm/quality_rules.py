"""Rule-based quality filtering against per-language character and word distributions.

A language profile is a pair of corpus-wide histograms: one of character classes, and one of the
most frequent words with a final bin for all others. Texts are compared with them by Jensen-Shannon
distance. Building the profiles takes two aggregations, and evaluation needs no shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pingtally.llm.corpus import language_word_counts
from pingtally.llm.text import (
    CHARACTER_CLASSES,
    LETTER_WORD,
    SPACED_WORD,
    TokenizedTexts,
    character_classes,
    code_points,
    extend_hash,
    histograms,
    map_chunks,
    to_struct_array,
    sanitize_text,
)
from pingtally.models.shipping import register_pickle_by_value
from pingtally.sinks.scratch import working_tables

register_pickle_by_value(__name__)

SYMBOLS = "#*$%&|<>"
MAX_LANGUAGES = 10_000

_MEASURES = """struct<n_words: long, word_chars: long, n_symbols: long, n_repeat_words: long,
    reference: string, character_distance: double, word_distance: double, word_noise: double>"""


class LanguageProfile(NamedTuple):
    """A language's character class and word distributions. The last word bin is for all others."""

    lang: str | None
    class_shares: np.ndarray
    words: list[str]
    word_shares: np.ndarray


@dataclass(frozen=True)
class QualityThresholds:
    min_words: int = 50
    max_repeat_percent: int = 50
    max_character_distance: float = 0.2
    max_word_distance: float = 0.3


def build_language_profiles(
    docs: DataFrame, common_words: int = 16
) -> list[LanguageProfile]:
    """Build a profile for each ``lang`` with words, including null. Tied words sort ascending.

    Each class proportion is the median over the language's texts, which is robust to junk texts.
    Proportions are rounded first to bound the size of the histogram used for the exact median.
    """
    proportions = map_chunks(
        docs.select("lang", "text"),
        _compute_class_proportions,
        "lang string, of array<double>",
    )
    medians = [
        F.median(F.round(F.col("of")[i], 3)) for i in range(len(CHARACTER_CLASSES))
    ]
    medians_df = (
        proportions.where(F.array_max("of") > 0).groupBy("lang").agg(F.array(*medians))
    )
    class_medians = dict(medians_df.head(MAX_LANGUAGES + 1))
    if len(class_medians) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {MAX_LANGUAGES} values, so it does not hold languages"
        )

    with working_tables(docs.sparkSession) as materialize:
        counts = materialize(language_word_counts(docs))
        totals = dict(counts.groupBy("lang").agg(F.sum("n")).collect())
        rank = F.row_number().over(
            Window.partitionBy("lang").orderBy(F.desc("n"), "word")
        )
        top_words = defaultdict(dict)
        for row in (
            counts.withColumn("rank", rank)
            .where(F.col("rank") <= common_words)
            .collect()
        ):
            top_words[row.lang][row.word] = row.n
    return [
        LanguageProfile(
            lang,
            _normalize_counts(np.array(class_medians[lang])),
            list(top_words[lang]),
            _normalize_counts(
                np.array(
                    [
                        *top_words[lang].values(),
                        totals[lang] - sum(top_words[lang].values()),
                    ]
                )
            ),
        )
        for lang in sorted(top_words, key=lambda lang: (lang is None, lang))
    ]


def evaluate_quality(
    docs: DataFrame,
    references: list[LanguageProfile],
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return quality metrics, ``base_failed`` and ``kept`` for each row of ``docs``.

    ``word_chars`` counts code points in words, ``n_symbols`` counts occurrences of ``SYMBOLS``,
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words``
    counts words covered by repeated trigrams. ``base_failed`` flags texts that are too repetitive
    or too short to estimate a distribution. Any other text is ``kept`` if its
    ``character_distance`` and ``word_distance`` from its ``reference`` are within the thresholds.
    The word threshold is widened by the sampling noise expected at the text's length.

    The reference is the profile for the row's ``lang``. If ``lang`` is null or has no profile, the
    nearest profile is used (the first on ties). With no profiles, distances are null and pass. Null
    or empty texts have no words and fail. Duplicate rows produce duplicate results, and other
    columns are ignored. Texts are never truncated, and empty input produces an empty result.
    """
    lines = F.filter(
        F.split(sanitize_text("text"), "\n"), lambda line: line.rlike(SPACED_WORD)
    )
    n_dup_lines = (F.size(lines) - F.size(F.array_distinct(lines))).cast("long")
    texts = docs.select(
        F.col("doc_id").cast("long"), "lang", "text", n_dup_lines.alias("n_dup_lines")
    )
    metrics = map_chunks(
        texts,
        partial(_compute_metrics, references),
        f"doc_id long, n_dup_lines long, measures {_MEASURES}",
    ).select("doc_id", "n_dup_lines", "measures.*")

    def passes_threshold(distance_col: str, threshold: Column | float) -> Column:
        return F.col(distance_col).isNull() | (F.col(distance_col) <= threshold)

    base_failed = (F.col("n_words") < thresholds.min_words) | (
        100 * F.col("n_repeat_words") > thresholds.max_repeat_percent * F.col("n_words")
    )
    matches_profile = passes_threshold(
        "character_distance", thresholds.max_character_distance
    ) & passes_threshold(
        "word_distance", F.hypot(F.lit(thresholds.max_word_distance), "word_noise")
    )
    return metrics.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        (~base_failed & matches_profile).alias("kept"),
        *("reference", "character_distance", "word_distance"),
    )


def jensen_shannon_distance(
    distributions: np.ndarray, reference: np.ndarray
) -> np.ndarray:
    """Return the distance, in [0, 1], between each row of ``distributions`` and ``reference``."""

    def entropy(probs: np.ndarray) -> np.ndarray:
        return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)

    divergence = (
        entropy((distributions + reference) / 2)
        - (entropy(distributions) + entropy(reference)) / 2
    )
    return np.sqrt(np.clip(divergence, 0, 1))


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=-1, keepdims=True), 1e-9)


def _class_histograms(texts: pa.Array) -> np.ndarray:
    points, offsets = code_points(texts)
    classes_by_text = np.split(character_classes(points), offsets[1:-1])
    return np.array(
        [
            np.bincount(classes, minlength=len(CHARACTER_CLASSES))
            for classes in classes_by_text
        ]
    )


def _compute_class_proportions(chunk: pa.RecordBatch) -> dict:
    return {
        "lang": chunk["lang"],
        "of": list(_normalize_counts(_class_histograms(chunk["text"]))),
    }


def _compute_metrics(references: list[LanguageProfile], chunk: pa.RecordBatch) -> dict:
    texts = chunk["text"]
    tokens = TokenizedTexts(texts, lower=False)
    lengths = pc.utf8_length(tokens.vocabulary).to_numpy()[tokens.codes]
    metrics = to_struct_array(
        n_words=tokens.counts,
        word_chars=np.bincount(tokens.text_of, lengths, len(texts)).astype(np.int64),
        n_symbols=pc.count_substring_regex(texts, f"[{SYMBOLS}]").cast(pa.int64()),
        n_repeat_words=_count_repeated_words(tokens),
        **_compute_profile_distances(references, texts, chunk["lang"]),
    )
    return {
        "doc_id": chunk["doc_id"],
        "n_dup_lines": chunk["n_dup_lines"],
        "measures": metrics,
    }


def _count_repeated_words(tokens: TokenizedTexts) -> np.ndarray:
    starts = np.flatnonzero(tokens.text_of[:-2] == tokens.text_of[2:])
    trigram_hashes = tokens.text_of[starts]
    for offset in range(3):
        trigram_hashes = extend_hash(trigram_hashes, tokens.codes[starts + offset])
    repeated_starts = starts[
        pd.Series(trigram_hashes).duplicated(keep=False).to_numpy()
    ]
    is_repeated = np.zeros(len(tokens.codes), bool)
    is_repeated[np.add.outer(repeated_starts, range(3))] = True
    return np.bincount(tokens.text_of[is_repeated], minlength=len(tokens.counts))


def _compute_profile_distances(
    references: list[LanguageProfile], texts: pa.Array, langs: pa.Array
) -> dict:
    if not references:
        nulls = pa.nulls(len(texts), pa.float64())
        return {
            "reference": nulls.cast(langs.type),
            **dict.fromkeys(
                ("character_distance", "word_distance", "word_noise"), nulls
            ),
        }
    class_proportions = _normalize_counts(_class_histograms(texts))
    tokens = TokenizedTexts(texts, LETTER_WORD)
    vocabulary = pc.utf8_lower(tokens.vocabulary)
    distances = np.empty((len(references), len(texts), 2))
    for i, profile in enumerate(references):
        other_bin = len(profile.words)
        bins = pc.index_in(
            vocabulary, pa.array(profile.words, vocabulary.type)
        ).fill_null(other_bin)
        counts = histograms(
            tokens.text_of, bins.to_numpy()[tokens.codes], (len(texts), other_bin + 1)
        )
        distances[i, :, 0] = jensen_shannon_distance(
            class_proportions, profile.class_shares
        )
        distances[i, :, 1] = jensen_shannon_distance(
            _normalize_counts(counts), profile.word_shares
        )

    profile_langs = pa.array([profile.lang for profile in references], langs.type)
    lang_idx = (
        pc.index_in(langs, profile_langs, skip_nulls=True).fill_null(-1).to_numpy()
    )
    profile_idx = np.where(
        lang_idx >= 0, lang_idx, distances.sum(axis=2).argmin(axis=0)
    )
    char_distances, word_distances = distances[
        profile_idx, np.arange(len(texts))
    ].T.copy()
    # Approximate the expected divergence of an n-word sample drawn from the profile itself.
    degrees_of_freedom = np.array([len(profile.words) for profile in references])[
        profile_idx
    ]
    expected_divergence = degrees_of_freedom / (
        8 * np.log(2) * np.maximum(tokens.counts, 1)
    )
    return {
        "reference": profile_langs.take(profile_idx),
        "character_distance": char_distances,
        "word_distance": word_distances,
        "word_noise": np.sqrt(expected_divergence),
    }
