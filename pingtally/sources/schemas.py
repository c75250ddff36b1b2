"""Explicit schemas for the input tables. Schemas are never inferred from the data."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The components of user data that the app migrates. All schemas and reports derive from this list.
COMPONENTS = (
    "history",
    "bookmarks",
    "open_tabs",
    "fxa",
    "gecko",
    "logins",
    "settings",
    "addons",
    "telemetry_identifiers",
    "search",
    "pinned_sites",
)

# Metric names in a migration ping; {} is a placeholder for the component.
FLAG_METRIC = "migration_{}_any_failures"
FAILURE_CODE_METRIC = "migration_{}_failure_reason"
SUCCESS_CODE_METRIC = "migration_{}_success_reason"
DURATION_METRIC = "migration_{}_total_duration"
VERSIONS_METRIC = "migration_migration_versions"

_TEXT = StringType()
_NUMBER = LongType()
_TIME = TimestampType()


def build_struct(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def _build_component_struct(data_type: DataType, *metrics: str) -> StructType:
    return build_struct(
        **{metric.format(name): data_type for name in COMPONENTS for metric in metrics}
    )


METRICS_SCHEMA = build_struct(
    boolean=_build_component_struct(BooleanType(), FLAG_METRIC),
    counter=_build_component_struct(_NUMBER, FAILURE_CODE_METRIC, SUCCESS_CODE_METRIC),
    timespan=_build_component_struct(build_struct(value=_NUMBER), DURATION_METRIC),
    labeled_string=build_struct(
        **{VERSIONS_METRIC: ArrayType(build_struct(key=_TEXT, value=_TEXT))}
    ),
)

MIGRATION_PING_SCHEMA = build_struct(
    document_id=_TEXT,
    submission_timestamp=_TIME,
    client_info=build_struct(
        client_id=_TEXT, app_build=_TEXT, os_version=_TEXT, device_model=_TEXT
    ),
    ping_info=build_struct(seq=_NUMBER, end_time=_TIME),
    metrics=METRICS_SCHEMA,
)

BASELINE_PING_SCHEMA = build_struct(
    document_id=_TEXT,
    submission_timestamp=_TIME,
    client_info=build_struct(client_id=_TEXT, app_build=_TEXT),
)

CORE_PING_SCHEMA = build_struct(
    document_id=_TEXT,
    submission_timestamp=_TIME,
    client_id=_TEXT,
    normalized_app_name=_TEXT,
    normalized_os=_TEXT,
    os_version=_TEXT,
    device_model=_TEXT,
    metadata=build_struct(
        uri=build_struct(app_update_channel=_TEXT, app_version=_TEXT)
    ),
)

UPLOAD_SCHEMA = build_struct(
    upload_id=_NUMBER, submission_timestamp=_TIME, document_id=_TEXT, body=_TEXT
)

REASON_CODE_SCHEMA = build_struct(label=_TEXT, kind=_TEXT, code=_NUMBER)

TABLE_SCHEMAS = {
    "migration_stable": MIGRATION_PING_SCHEMA,
    "migration_live": MIGRATION_PING_SCHEMA,
    "baseline_stable": BASELINE_PING_SCHEMA,
    "baseline_live": BASELINE_PING_SCHEMA,
    "core_stable": CORE_PING_SCHEMA,
    "core_live": CORE_PING_SCHEMA,
    "migration_uploads": UPLOAD_SCHEMA,
    "reason_codes": REASON_CODE_SCHEMA,
}


def extend_schema(schema: StructType, **fields: DataType) -> StructType:
    """Return a copy of ``schema`` with ``fields`` appended."""
    return StructType([*schema.fields, *build_struct(**fields).fields])


def prune_schema(schema: StructType, paths: Sequence[str]) -> StructType:
    """Prune ``schema`` to the given dotted paths, including any fields nested under them."""
    selected = {}
    for field in schema:
        subpaths = [
            path.partition(".")[2]
            for path in paths
            if path.partition(".")[0] == field.name
        ]
        if subpaths:
            selected[field.name] = (
                field.dataType
                if "" in subpaths
                else prune_schema(field.dataType, subpaths)
            )
    return build_struct(**selected)


def find_schema_mismatches(
    expected: DataType, actual: DataType, path: str = ""
) -> Iterator[str]:
    """Yield a message for each missing field or type mismatch. Extra fields are allowed."""
    if isinstance(expected, StructType) and isinstance(actual, StructType):
        for field in expected:
            field_path = f"{path}.{field.name}" if path else field.name
            if field.name in actual.names:
                yield from find_schema_mismatches(
                    field.dataType, actual[field.name].dataType, field_path
                )
            else:
                yield f"{field_path} is missing"
    elif isinstance(expected, ArrayType) and isinstance(actual, ArrayType):
        yield from find_schema_mismatches(
            expected.elementType, actual.elementType, f"{path}[]"
        )
    elif expected != actual:
        yield f"{path} is {actual.simpleString()}, not {expected.simpleString()}"
