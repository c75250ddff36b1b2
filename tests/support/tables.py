"""Build synthetic rows for the input tables and write them as Parquet files."""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from pingtally.sources import schemas

REASON_CODES = [
    {"label": "LOCKED", "kind": "failure", "code": 1},
    {"label": "DAMAGED", "kind": "failure", "code": 2},
    {"label": "COPIED", "kind": "success", "code": 1},
    {"label": "WAS_EMPTY", "kind": "success", "code": 3},
]

_serial = itertools.count()


def day(month_day: str) -> date:
    """Parse a date in 2020, e.g. ``day("02-09")``."""
    return date.fromisoformat(f"2020-{month_day}")


def at(time: str | datetime) -> datetime:
    """Parse a UTC timestamp in 2020, e.g. ``at("02-09 10:30")``. Return datetimes unchanged."""
    return datetime.fromisoformat(f"2020-{time}") if isinstance(time, str) else time


def _make_envelope(time: str | datetime, document: str | None) -> dict:
    document = f"document-{next(_serial):08d}" if document is None else document
    return {"document_id": document, "submission_timestamp": at(time)}


def make_migration_ping(
    client_id: str | None,
    time: str | datetime,
    *,
    document: str | None = None,
    build: str | None = "100",
    os: str | None = None,
    device: str | None = None,
    seq: int | None = None,
    ended: str | datetime | None = None,
    failure_codes: Mapping[str, int] | None = None,
    success_codes: Mapping[str, int] | None = None,
    durations: Mapping[str, int] | None = None,
    versions: Sequence[tuple | None] | None = None,
    **flags: bool | None,
) -> dict:
    """Build a migration ping. Pass a component name as a keyword to set its failure flag."""

    def key_by_metric(template: str, values: Mapping | None) -> dict:
        return {
            template.format(component): value
            for component, value in (values or {}).items()
        }

    assert set(flags) <= set(schemas.COMPONENTS)
    timespans = {
        component: {"value": value} for component, value in (durations or {}).items()
    }
    client_info = dict(
        client_id=client_id, app_build=build, os_version=os, device_model=device
    )
    return _make_envelope(time, document) | {
        "client_info": client_info,
        "ping_info": {"seq": seq, "end_time": ended and at(ended)},
        "metrics": {
            "boolean": key_by_metric(schemas.FLAG_METRIC, flags),
            "counter": key_by_metric(schemas.FAILURE_CODE_METRIC, failure_codes)
            | key_by_metric(schemas.SUCCESS_CODE_METRIC, success_codes),
            "timespan": key_by_metric(schemas.DURATION_METRIC, timespans),
            "labeled_string": {schemas.VERSIONS_METRIC: versions},
        },
    }


def make_baseline_ping(
    client_id: str | None, time: str | datetime, *, document: str | None = None
) -> dict:
    return _make_envelope(time, document) | {
        "client_info": {"client_id": client_id, "app_build": "100"}
    }


def make_core_ping(
    client_id: str | None,
    time: str | datetime,
    *,
    document: str | None = None,
    app: str | None = "Legacy",
    channel: str | None = "beta",
    version: str | None = "68",
    os: str | None = None,
    device: str | None = None,
) -> dict:
    return _make_envelope(time, document) | {
        "client_id": client_id,
        "normalized_app_name": app,
        "normalized_os": "Android",
        "os_version": os,
        "device_model": device,
        "metadata": {"uri": {"app_update_channel": channel, "app_version": version}},
    }


def make_upload(
    body: str | None, time: str = "02-09 10:00", document: str | None = "document"
) -> dict:
    return {
        "upload_id": next(_serial),
        "submission_timestamp": at(time),
        "document_id": document,
        "body": body,
    }


def add_file(folder: str | Path, table_name: str, rows: list[dict]) -> None:
    """Append ``rows`` to a table as a new Parquet file, simulating a collector."""
    table_path = Path(folder, f"{table_name}.parquet")
    table_path.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(schemas.TABLE_SCHEMAS[table_name])
    pq.write_table(
        pa.Table.from_pylist(rows, schema),
        table_path / f"part-{next(_serial):08d}.parquet",
    )


def write_tables(folder: str | Path, **tables: list[dict]) -> str:
    """Write all input tables. Omitted tables are empty, except for the default reason codes."""
    defaults = dict.fromkeys(schemas.TABLE_SCHEMAS, []) | {"reason_codes": REASON_CODES}
    for table_name, rows in (defaults | tables).items():
        add_file(folder, table_name, rows)
    return str(folder)


def get_data_file_mtimes(folder: str | Path) -> dict[Path, int]:
    """Map each Parquet data file under ``folder`` to its modification time in nanoseconds."""
    root = Path(str(folder).removeprefix("file:"))
    return {path: path.stat().st_mtime_ns for path in root.rglob("part-*.parquet")}
