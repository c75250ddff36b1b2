"""Reference implementation of upload validation using Python's built-in JSON parser."""

from __future__ import annotations

import json

from pingtally.sources import schemas


def parse_body(upload: dict) -> dict | None:
    """Return the parsed body, or None unless it is exactly one standard JSON object."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        body = json.loads(upload["body"] or "", parse_constant=reject_constant)
    except ValueError:
        return None
    return body if isinstance(body, dict) else None


def get_metric_values(body: dict, group: str, *templates: str) -> list:
    """Return the non-null values of the given metrics across all components."""
    metrics = (body.get("metrics") or {}).get(group) or {}
    values = (
        metrics.get(template.format(name))
        for name in schemas.COMPONENTS
        for template in templates
    )
    return [value for value in values if value is not None]


def get_durations(body: dict) -> list:
    timespans = get_metric_values(body, "timespan", schemas.DURATION_METRIC)
    return [
        timespan["value"] for timespan in timespans if timespan.get("value") is not None
    ]


def classify_upload(upload: dict) -> str:
    if not upload["document_id"]:
        return "no_document_id"
    if (body := parse_body(upload)) is None:
        return "malformed"
    codes = get_metric_values(
        body, "counter", schemas.FAILURE_CODE_METRIC, schemas.SUCCESS_CODE_METRIC
    )
    has_valid_types = (
        all(
            type(flag) is bool
            for flag in get_metric_values(body, "boolean", schemas.FLAG_METRIC)
        )
        and all(
            type(span) is dict
            for span in get_metric_values(body, "timespan", schemas.DURATION_METRIC)
        )
        and all(
            type(n) is int and -(2**63) <= n < 2**63
            for n in codes + get_durations(body)
        )
    )
    return "accepted" if has_valid_types else "wrong_type"
