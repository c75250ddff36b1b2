"""The data quality checks, ready to run on a folder of input tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pingtally.dates import DAY, HISTORY_START, TODAY, DateRange
from pingtally.quality import delivery
from pingtally.quality.codes import find_unknown_codes
from pingtally.quality.distortion import compute_failure_rate_distortion
from pingtally.quality.grain_drift import compute_grain_drift
from pingtally.quality.rules import quarantine_violations
from pingtally.quality.shared_ids import find_reused_sequence_numbers
from pingtally.sinks.scratch import create_scratch_folder
from pingtally.sources.pings import PING_KINDS, LIVE, STABLE, PingSource


def ping_quality_checks(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Quarantine pings that fail validation and count the violations per date and rule."""
    source = PingSource(spark, folder)
    for side in (STABLE, LIVE):
        source.check_schema(f"migration_{side}")
    return quarantine_violations(
        source.unified(today), f"{create_scratch_folder(spark)}/quarantine"
    )


def unknown_reason_codes(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """List unlabelled reason codes with ping and client counts, so the labels can be updated."""
    source = PingSource(spark, folder)
    return find_unknown_codes(source.unified(today), source.reasons)


def live_stable_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each live ping table against its stable table by date."""
    return delivery.reconcile(
        _read_pings_by_kind(spark, folder, LIVE),
        _read_pings_by_kind(spark, folder, STABLE),
    )


def collection_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Find hours with no pings of a kind, to distinguish outages from real dips in the reports."""
    return delivery.find_outages(_read_received_envelopes(spark, folder))


def resend_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the time between duplicate submissions, to size the deduplication lookback."""
    return delivery.summarize_resends(_read_received_envelopes(spark, folder))


def heavy_client_distortion(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Compute daily component failure rates with and without heavy hitters (clones, test rigs)."""
    return compute_failure_rate_distortion(PingSource(spark, folder).unified(today))


def shared_client_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Find client ids shared by multiple devices, which per-client metrics count as one client."""
    return find_reused_sequence_numbers(PingSource(spark, folder).pings("migration"))


def history_grain_drift(
    spark: SparkSession, folder: str, start: date = HISTORY_START, today: date = TODAY
) -> DataFrame:
    """Measure how much daily loads overcount attempts compared with a single full-history run."""
    history = [DateRange(start, today - DAY)]
    return compute_grain_drift(
        PingSource(spark, folder).pings("migration", STABLE, history)
    )


def ping_delay_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize migration ping latency, which shows how far the reports lag the migrations."""
    return delivery.compute_delay_profile(PingSource(spark, folder).pings("migration"))


def ping_sequence_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Detect migration pings missing from both tables, using gaps in client sequence numbers."""
    source = PingSource(spark, folder)
    pings = source.pings("migration", STABLE).unionByName(
        source.pings("migration", LIVE)
    )
    return delivery.find_sequence_gaps(pings)


def _read_received_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    return delivery.get_received_envelopes(
        _read_pings_by_kind(spark, folder, LIVE),
        _read_pings_by_kind(spark, folder, STABLE),
    )


def _read_pings_by_kind(
    spark: SparkSession, folder: str, side: str
) -> dict[str, DataFrame]:
    return {kind: PingSource(spark, folder).pings(kind, side) for kind in PING_KINDS}
