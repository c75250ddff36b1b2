"""Look up labels for the numeric reason codes in pings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_CODES = 100_000


def build_reason_lookup(
    codes: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_CODES
) -> DataFrame:
    """Build a lookup with one ``label`` per ``kind`` and ``code``, so joins to it never fan out.

    The lookup gets a broadcast hint only if its row count is within ``max_broadcast_rows``. A
    larger one is joined like any other table.
    """
    head = codes.limit(max_broadcast_rows + 1).select("kind", "code").collect()
    can_broadcast = len(head) <= max_broadcast_rows
    if not can_broadcast or len(set(head)) < len(head):
        codes = codes.groupBy("kind", "code").agg(F.min("label").alias("label"))
    return F.broadcast(codes) if can_broadcast else codes


def with_label(
    df: DataFrame, reasons: DataFrame, code_col: str, kind: str
) -> DataFrame:
    """Replace ``code_col`` with its label for ``kind``, falling back to the code as a string."""
    labels = reasons.filter(F.col("kind") == kind).select("code", "label")
    label_or_code = F.coalesce(F.col("label"), F.col(code_col).cast("string"))
    return (
        df.join(labels, F.col(code_col) == F.col("code"), "left")
        .withColumn(code_col, label_or_code)
        .drop("code", "label")
    )
