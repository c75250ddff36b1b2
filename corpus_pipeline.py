"""From raw documents to a shuffled training mix, in five stages.

Each stage takes the Spark session, the output of the previous stage, and the directory containing
the ``documents``, ``labels`` and ``benchmark`` tables. All but the last preserve the input
columns. Run it with ``python corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER``, or call ``run``.
Every stage processes texts of any length without truncation, passes extra columns through, and
returns an empty DataFrame for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pingtally.llm.corpus import in_fold, read_table
from pingtally.llm.decontamination import drop_contaminated
from pingtally.llm.line_templates import drop_recurring_lines
from pingtally.llm.mixing import (
    assign_cyclic_weights,
    document_sizes,
    mix_sources,
    build_mixed_corpus,
)
from pingtally.llm.near_duplicates import drop_near_duplicates
from pingtally.llm.quality_classifier import fit_quality_classifier
from pingtally.llm.queries import (
    DECISION_THRESHOLD,
    MIX_PLAN,
    SOURCE_WEIGHTS,
    training_labels,
)
from pingtally.llm.text import SPACED_WORD
from pingtally.session import build_session
from pingtally.sinks.scratch import stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled data in ``sf_dir``.

    Null texts are scored as empty strings, and duplicate rows are kept or dropped together. If
    there are no labels, all documents are kept.
    """
    labels = training_labels(spark, sf_dir, "quality", held_out=in_fold(0, 5))
    classifier = fit_quality_classifier(read_table(spark, sf_dir, "documents"), labels)
    return docs.filter(classifier.score("text") >= DECISION_THRESHOLD)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that match recurring templates and update ``n_chars``.

    A document is dropped if this removes all of its words. Null, empty and unaffected texts pass
    through unchanged.
    """
    cleaned = drop_recurring_lines(
        docs.select("doc_id", "text", F.struct("*").alias("row"))
    )
    changed = F.size("dropped_lines") > 0
    n_chars = F.when(changed, F.length("text")).otherwise(F.col("row.n_chars"))
    row = F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    filtered_docs = cleaned.filter(~changed | F.col("text").rlike(SPACED_WORD))
    return filtered_docs.select(row.alias("row")).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 0.8 similarity on five-word shingles, keeping the smallest id per cluster.

    Texts without words are not clustered and are always kept.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a passage from a benchmark item. Texts without words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Return one row per occurrence of a document in the mix, with its ``shard`` and ``position``.

    Null is treated as its own source, duplicate rows count once, and texts without words are
    excluded.
    """
    sizes = document_sizes(docs)
    return build_mixed_corpus(
        docs, mix_sources(sizes, assign_cyclic_weights(sizes, SOURCE_WEIGHTS), MIX_PLAN)
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", remove_boilerplate),
    ("minhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("source_mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each result in shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "input", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new folder for the mix")
    arguments = parser.parse_args()
    run(build_session(), arguments.input).write.parquet(arguments.output)
