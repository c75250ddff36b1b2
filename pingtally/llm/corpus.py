"""Training data utilities: fold assignment, labelled document sampling and word counts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pingtally.llm.text import CHUNK_BYTES, LETTER_WORD, TokenizedTexts, map_chunks
from pingtally.models.shipping import register_pickle_by_value
from pingtally.operators.joins import broadcast_if_small

register_pickle_by_value(__name__)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == fold


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` whose ``doc_id`` is in the materialized table ``excluded``."""
    ids = broadcast_if_small(excluded.select("doc_id")).alias("unwanted")
    return docs.alias("docs").join(
        ids, F.expr("docs.doc_id = unwanted.doc_id"), "left_anti"
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return ``text`` and ``label`` for a deterministic sample of up to ``max_rows`` documents.

    ``labels`` has ``doc_id`` and ``label`` columns; labels other than 0 and 1 are ignored.
    Duplicate texts are merged into one example with their mean label.
    """
    sampled_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(F.avg("label").alias("label"))
    )


def language_word_counts(docs: DataFrame) -> DataFrame:
    """Return the occurrence count ``n`` per ``lang`` and lowercase ``word`` across ``docs``."""
    schema = "lang string, word string, n long"
    partial_counts = map_chunks(
        docs.select("lang", "text"), _count_words, schema, 2 * CHUNK_BYTES
    )
    return partial_counts.groupBy("lang", "word").agg(F.sum("n").alias("n"))


def _count_words(chunk: pa.RecordBatch) -> dict:
    words = TokenizedTexts(chunk["text"], LETTER_WORD)
    languages = chunk["lang"].dictionary_encode(null_encoding="encode")
    language_ids = languages.indices.to_numpy().astype(np.int64)[words.text_of]
    pairs, counts = np.unique(language_ids << 32 | words.codes, return_counts=True)
    return {
        "lang": languages.dictionary.take(pairs >> 32),
        "word": pc.utf8_lower(words.vocabulary)
        .take(pairs & 0xFFFFFFFF)
        .cast(chunk["text"].type),
        "n": counts,
    }
