"""Add group totals and share-of-total columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingtally.functions.arithmetic import ratio


def with_group_total(
    df: DataFrame, group_cols: Sequence[str], count_col: str, output_col: str
) -> DataFrame:
    """Add the sum of ``count_col`` over each row's group, using a null-safe join on the group key.

    A window would hold a whole group in one task. With a join, Spark broadcasts the totals when
    runtime statistics show they are small, and splits skewed groups otherwise.
    """
    totals = df.groupBy(*group_cols).agg(F.sum(count_col).alias(output_col))
    keyed_totals = totals.select(F.struct(*group_cols).alias("_group"), output_col)
    return df.join(keyed_totals, F.struct(*group_cols) == F.col("_group"), "left").drop(
        "_group"
    )


def with_share(df: DataFrame, group_cols: Sequence[str], count_col: str) -> DataFrame:
    """Add ``share``: each row's ``count_col`` as a fraction of its group total."""
    with_totals = with_group_total(df, group_cols, count_col, "_total")
    return with_totals.withColumn("share", ratio(count_col, "_total")).drop("_total")
