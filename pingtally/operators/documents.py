"""Deduplicate documents and order them per client.

Deduplication uses partial aggregation before the shuffle, so even a document sent a billion times
reaches its reduce task as one row per input partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pingtally.operators.sequences import WindowAggregate, Sequences

DOCUMENT_DATE_KEY = ("date", "document_id")
PING_ORDER = ("submission_timestamp", "document_id")


def ping_order() -> Column:
    """Return the ping sort key: submission time, with document ID as the tiebreaker."""
    return F.struct(*PING_ORDER)


def get_earliest_rows(
    df: DataFrame,
    key_cols: Sequence[str],
    order_col: Column | str = "submission_timestamp",
) -> DataFrame:
    """Return the earliest row for each key, with all its columns."""
    non_key_cols = [name for name in df.columns if name not in key_cols]
    earliest = df.groupBy(*key_cols).agg(
        F.min_by(F.struct(*non_key_cols), order_col).alias("first")
    )
    return earliest.select(*key_cols, "first.*").select(*df.columns)


def deduplicate_client_documents(
    pings: DataFrame, *columns: Column | str, **window_aggs: WindowAggregate
) -> DataFrame:
    """Return the earliest row of each migration document, dropping it if it has no client ID.

    The output has ``client_id``, ``submission_timestamp``, ``document_id``, the ``columns``, and
    the ``window_aggs`` computed over the client's other documents.
    """
    projected = pings.select("client_info.client_id", *PING_ORDER, *columns)
    documents = get_earliest_rows(projected, ["document_id"]).filter(
        F.isnotnull("client_id")
    )
    return Sequences.sampled(projected, ["client_id"], PING_ORDER).annotate(
        documents, **window_aggs
    )


def find_missing_rows(
    incoming: DataFrame, existing: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the earliest ``incoming`` row for each key that is not in ``existing``.

    Both sides are deduplicated by key first, and the anti join reuses that partitioning.
    """
    return get_earliest_rows(incoming, key_cols).join(
        existing.select(*key_cols).distinct(), list(key_cols), "left_anti"
    )


def collect_distinct_dates(df: DataFrame) -> list[date]:
    """Collect sorted distinct ``date`` values. The list is bounded by date range, not row count."""
    return sorted(row["date"] for row in df.select("date").distinct().collect())
