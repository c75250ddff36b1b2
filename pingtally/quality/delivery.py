"""Completeness and latency checks for ping delivery."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pingtally.dates import merge_into_ranges
from pingtally.functions.arithmetic import ratio
from pingtally.functions.time import (
    DAY_SECONDS,
    HOUR_SECONDS,
    MINUTE_SECONDS,
    add_seconds,
    submission_date,
    submission_hour,
    time_within,
    utc_date,
)
from pingtally.operators.documents import collect_distinct_dates, get_earliest_rows
from pingtally.operators.sequences import Sequences, before

# Exclusive upper bounds, in seconds. A delay is assigned to the first matching band.
DELAY_BANDS = {
    "negative": 0,
    "under_15m": 15 * MINUTE_SECONDS,
    "under_1h": HOUR_SECONDS,
    "under_1d": DAY_SECONDS,
    "under_7d": 7 * DAY_SECONDS,
}


def reconcile(
    live: Mapping[str, DataFrame], stable: Mapping[str, DataFrame]
) -> DataFrame:
    """Compare live and stable row counts and document overlap per ping kind and date."""
    in_live = F.col("live_rows") > 0
    in_stable = F.col("stable_rows") > 0
    return (
        _extract_envelopes(live)
        .withColumn("is_live", F.lit(True))
        .unionByName(_extract_envelopes(stable).withColumn("is_live", F.lit(False)))
        .groupBy("ping_kind", submission_date(), "document_id")
        .agg(
            F.count_if("is_live").alias("live_rows"),
            F.count_if(~F.col("is_live")).alias("stable_rows"),
        )
        .groupBy("ping_kind", "date")
        .agg(
            F.sum("live_rows").alias("live_rows"),
            F.sum("stable_rows").alias("stable_rows"),
            F.count_if(in_live & in_stable).alias("shared_documents"),
            F.count_if(~in_stable).alias("only_live"),
            F.count_if(~in_live).alias("only_stable"),
        )
    )


def compute_delay_profile(pings: DataFrame) -> DataFrame:
    """Count documents per date and delay band, measured from run end to first submission."""
    timestamps = pings.select(
        "document_id", "submission_timestamp", "ping_info.end_time"
    )
    ended_on_earlier_date = utc_date("end_time") < utc_date("submission_timestamp")
    band = _delay_band(
        F.when(F.isnull("end_time"), "unknown"), "end_time", "submission_timestamp"
    )
    share = ratio("pings", F.sum("pings").over(Window.partitionBy("date")))
    return (
        get_earliest_rows(timestamps, ["document_id"])
        .groupBy(submission_date(), band.alias("band"))
        .agg(
            F.count("*").alias("pings"),
            F.count_if(ended_on_earlier_date).alias("from_earlier_date"),
        )
        .select("date", "band", "pings", share.alias("share"), "from_earlier_date")
    )


def get_received_envelopes(
    live: Mapping[str, DataFrame], stable: Mapping[str, DataFrame]
) -> DataFrame:
    """Union the live and stable ping envelopes without double-counting rows present in both.

    The comparison is limited to the few dates covered by the live tables.
    """
    live_envelopes = _extract_envelopes(live)
    stable_envelopes = _extract_envelopes(stable)
    live_dates = merge_into_ranges(
        collect_distinct_dates(live_envelopes.select(submission_date()))
    )
    in_live_dates = time_within("submission_timestamp", live_dates)
    return stable_envelopes.unionByName(
        live_envelopes.exceptAll(stable_envelopes.filter(in_live_dates))
    )


def summarize_resends(envelopes: DataFrame) -> DataFrame:
    """Count documents per ping kind, banded by the time between first and last submission.

    ``on_several_dates`` counts documents with duplicates that per-date deduplication would miss.
    """
    same_timestamp = F.col("first") == F.col("last")
    no_resend_cases = F.when(F.col("rows") == 1, "single").when(
        same_timestamp, "same_instant"
    )
    return (
        envelopes.groupBy("ping_kind", "document_id")
        .agg(
            F.count("*").alias("rows"),
            F.min("submission_timestamp").alias("first"),
            F.max("submission_timestamp").alias("last"),
        )
        .groupBy(
            "ping_kind", _delay_band(no_resend_cases, "first", "last").alias("band")
        )
        .agg(
            F.count("*").alias("documents"),
            F.sum(F.col("rows") - 1).alias("extra_rows"),
            F.count_if(utc_date("first") < utc_date("last")).alias("on_several_dates"),
        )
    )


def find_outages(envelopes: DataFrame) -> DataFrame:
    """Find consecutive clock hours with no pings of a kind, with the adjacent hours' ping counts.

    Each kind is checked up to the latest hour in which a ping of any kind was received. An outage
    that extends to that hour is flagged as ``ongoing``.
    """
    hourly_counts = envelopes.groupBy("ping_kind", submission_hour()).count()
    # Both windows run on aggregated data: one row per ping kind and hour.
    last_hour = F.max("hour").over(Window.partitionBy())
    kind_window = Window.partitionBy("ping_kind").orderBy("hour")
    next_hour = F.lead("hour").over(kind_window)
    gap_seconds = F.unix_seconds("silent_until") - F.unix_seconds("hour") - HOUR_SECONDS
    return (
        hourly_counts.withColumn("silent_until", F.coalesce(next_hour, last_hour))
        .select(
            "ping_kind",
            add_seconds("hour", HOUR_SECONDS).alias("silent_from"),
            "silent_until",
            F.floor(gap_seconds / HOUR_SECONDS).alias("silent_hours"),
            F.col("count").alias("pings_before"),
            F.lead("count", default=0).over(kind_window).alias("pings_after"),
            next_hour.isNull().alias("ongoing"),
        )
        .filter(F.col("silent_hours") > 0)
    )


def find_sequence_gaps(pings: DataFrame) -> DataFrame:
    """Find gaps in each client's sequence numbers, with the arrival time of the following ping."""
    received = pings.select(
        "client_info.client_id",
        "ping_info.seq",
        F.col("submission_timestamp").alias("noticed_at"),
    ).filter(F.isnotnull("client_id") & (F.col("seq") >= 0))
    sequences = Sequences.sampled(received, ["client_id"], ["seq", "noticed_at"])
    deduplicated = sequences.merge_ties(received, noticed_at=F.min)

    previous_seq = F.coalesce("previous", F.lit(-1))
    last_missing = F.col("seq") - 1
    return (
        sequences.annotate(deduplicated, previous=before("seq", F.max))
        .filter(last_missing > previous_seq)
        .select(
            "client_id",
            (previous_seq + 1).alias("first_missing"),
            last_missing.alias("last_missing"),
            (last_missing - previous_seq).alias("lost_pings"),
            "noticed_at",
        )
    )


def _extract_envelopes(pings_by_kind: Mapping[str, DataFrame]) -> DataFrame:
    """Union the envelope columns (ping kind, document id, submission time) of the given tables."""
    envelope_dfs = (
        df.select(F.lit(kind).alias("ping_kind"), "document_id", "submission_timestamp")
        for kind, df in pings_by_kind.items()
    )
    return reduce(DataFrame.unionByName, envelope_dfs)


def _delay_band(cases: Column, start_col: str, end_col: str) -> Column:
    """Extend the ``when`` chain in ``cases`` with bands for the delay between two timestamps."""
    for name, upper_bound in DELAY_BANDS.items():
        cases = cases.when(F.col(start_col) > add_seconds(end_col, -upper_bound), name)
    return cases.otherwise("longer")
