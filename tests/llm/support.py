"""Synthetic test documents and pure Python reference tokenizers."""

from __future__ import annotations

import random
import re
import string

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    """row node parent value words tokens size score kept label line_no dropped
    text_key n key block shard position rank target weight window item_id a.b""".split()
)


def generate_text(
    seed: int, n_words: int, alphabet: str = "abcdefghiklmnoprstu"
) -> str:
    """Generate random words from a vocabulary large enough to avoid accidental passage overlap."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(4, 8))) for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = generate_text(rng.getrandbits(40), 1)
    return " ".join(words)


def edge_case_texts() -> list[str | None]:
    return [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "\n\n",
        "one",
        "12 34 ... !!!",
        "Ünï ÜNÏ çödé 日本語 😀 İi ΟΔΟΣ. x\x00y \x1c z",
        "x" * 300_000,
        "same same same same same same same same",
        generate_text(0, 400_000),
    ]


def make_document_table(rows: list) -> pa.Table:
    """Build a document table from texts or partial row dicts; IDs default to the row index."""
    records = []
    for index, row in enumerate(rows):
        row = row if isinstance(row, dict) else {"text": row}
        n_chars = None if row["text"] is None else len(row["text"])
        records.append(
            {"doc_id": index, "lang": "en", "source": "web", "n_chars": n_chars} | row
        )
    return pa.Table.from_pylist(records, DOCUMENT_SCHEMA)


def make_documents_df(
    spark: SparkSession, rows: list, partitions: int = 3
) -> DataFrame:
    return spark.createDataFrame(make_document_table(rows)).repartition(partitions)


def edge_case_rows() -> list[dict]:
    """Return rows covering edge-case texts, nulls in every column, and an exact duplicate."""
    duplicate_row = {"doc_id": 100, "text": generate_text(100, 60)}
    return [
        *(
            {"doc_id": doc_id, "text": text}
            for doc_id, text in enumerate(edge_case_texts())
        ),
        duplicate_row,
        duplicate_row,
        {
            "doc_id": -7,
            "text": generate_text(101, 60),
            "lang": None,
            "source": None,
            "n_chars": None,
        },
        {"doc_id": None, "text": generate_text(102, 60)},
    ]


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.select("*", *(F.lit("extra").alias(name) for name in CLASHING_COLUMNS))


def make_edge_case_df(spark: SparkSession) -> DataFrame:
    return with_clashing_columns(make_documents_df(spark, edge_case_rows()))


def make_labels_df(spark: SparkSession, labels: list[tuple]) -> DataFrame:
    return spark.createDataFrame(labels, "doc_id long, label int")


def collect_by_doc_id(df: DataFrame) -> dict[int, dict]:
    return {row["doc_id"]: row for row in df.toArrow().to_pylist()}


def run_sql(statement: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t\n\x0b\x0c\r]+", text or "")


def alphanumeric_words(text: str | None) -> list[str]:
    return re.findall("[a-z0-9\x80-\U0010ffff]+", ascii_lower(text))
