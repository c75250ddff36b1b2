"""Predefined jobs over a folder containing the ``documents``, ``labels`` and ``benchmark`` tables.

Each job returns one row per document. Jobs that train a model hold out one fold, chosen by a
checksum of the id, and flag it in ``held_out`` so accuracy can be evaluated from the output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pingtally.llm.corpus import in_fold, read_table
from pingtally.llm.decontamination import contamination_report
from pingtally.llm.language_id import identify_languages
from pingtally.llm.language_model import score_texts
from pingtally.llm.licenses import scan_licenses
from pingtally.llm.line_templates import drop_recurring_lines
from pingtally.llm.mixing import (
    MixPlan,
    assign_cyclic_weights,
    document_sizes,
    mix_sources,
)
from pingtally.llm.near_duplicates import near_duplicate_groups
from pingtally.llm.quality_classifier import fit_quality_classifier
from pingtally.llm.quality_rules import evaluate_quality, build_language_profiles
from pingtally.llm.sketches import SimilarityConfig
from pingtally.llm.toxicity import fit_toxicity_model

DECISION_THRESHOLD = 0.3
SOURCE_WEIGHTS = (5, 2, 1)
MIX_PLAN = MixPlan(volume=1.5, max_epochs=2)
BASE_PHRASES = ("cc by", "general public license", "all rights reserved")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents at a Jaccard threshold of 0.85 and flag the one kept from each cluster."""
    return near_duplicate_groups(
        read_table(spark, folder, "documents"), SimilarityConfig(threshold=0.85)
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove boilerplate lines from each text and report which lines were dropped."""
    cleaned = drop_recurring_lines(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    return cleaned.withColumn("n_dropped", F.size("dropped_lines").cast("long"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Compute quality metrics and check each text against the corpus profile for its language."""
    docs = read_table(spark, folder, "documents")
    return evaluate_quality(docs, build_language_profiles(docs))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each text's log10 probability under an n-gram model trained on 90% of the corpus."""
    return score_texts(read_table(spark, folder, "documents"), ~in_fold(0, 10)).select(
        "doc_id",
        (~F.col("learned")).alias("held_out"),
        *("n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each text is high quality, training on 80% of the labels."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(0, 5)
    model = fit_quality_classifier(
        docs, training_labels(spark, folder, "quality", held_out)
    )
    scores = docs.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scores.select("*", _predicted_label())


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each text is toxic and report the offending sentences."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(2, 4)
    model = fit_toxicity_model(docs, training_labels(spark, folder, "toxic", held_out))
    return (
        docs.select("doc_id", model.assess("text", DECISION_THRESHOLD).alias("verdict"))
        .select("doc_id", held_out.alias("held_out"), "verdict.*")
        .select(
            "doc_id",
            "held_out",
            "score",
            _predicted_label(),
            "n_sentences",
            "offending",
        )
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each text's words covered by benchmark 10-grams and summarize the matched items."""
    report = contamination_report(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return report.select(
        *("doc_id", "n_words", "n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampled amount and position in a mix sized at 150% of the corpus."""
    sizes = document_sizes(read_table(spark, folder, "documents"))
    return mix_sources(sizes, assign_cyclic_weights(sizes, SOURCE_WEIGHTS), MIX_PLAN)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Return each text's license notices, with a summary of exact ``BASE_PHRASES`` matches."""
    base_matches = F.filter(
        "notices",
        lambda notice: notice["phrase"].isin(*BASE_PHRASES) & (notice["edits"] == 0),
    )
    scans = scan_licenses(read_table(spark, folder, "documents")).withColumn(
        "base", base_matches
    )
    return scans.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("base.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
        "notices",
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each text's language, training on 75% of the corpus."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(2, 4)
    return identify_languages(docs, docs.filter(~held_out)).select(
        "doc_id", held_out.alias("held_out"), F.col("lang").alias("lang_pred"), "score"
    )


def training_labels(
    spark: SparkSession, folder: str, name: str, held_out: Column
) -> DataFrame:
    """Return ``doc_id`` and column ``name`` as ``label``, excluding held-out rows."""
    labels = read_table(spark, folder, "labels").filter(~held_out)
    return labels.select("doc_id", F.col(name).alias("label"))


def _predicted_label() -> Column:
    return (F.col("score") >= DECISION_THRESHOLD).cast("int").alias("predicted")
