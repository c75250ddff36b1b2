"""Strict JSON parsing: validate that a string is exactly one standard JSON object.

Spark's parsers stop after the first value and ignore trailing content. To detect this, a sentinel
field holding the input's hash is inserted before the final brace. An input cannot feasibly contain
its own hash, so the sentinel appears at the top level only if that brace closes the first value.
A single parse therefore both decodes and validates the input.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from pingtally.sources.schemas import extend_schema

# These two names are randomized to avoid collisions with fields in the input.
SENTINEL_FIELD = f"_seal_{secrets.token_hex(8)}"

# The parser stores the input here if it is malformed or a field does not have the declared type.
_CORRUPT_RECORD_COLUMN = f"_rejected_{secrets.token_hex(8)}"

_UNLIMITED = 2**31 - 1
_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "maxNumLen": str(_UNLIMITED),
    "maxStringLen": str(_UNLIMITED),
}
_WHITE_SPACE = " \t\r\n"

# The parser's field name length limit is not configurable, so longer names are truncated. The last
# regex alternative consumes all other strings, so a match never starts inside one.
MAX_NAME_LENGTH = 50_000
_STRING_CHAR_PATTERN = r"""(?:[^"\\\x00-\x1F]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})"""
_LONG_NAME_PATTERN = rf"""("{_STRING_CHAR_PATTERN}{{{MAX_NAME_LENGTH}}}+){_STRING_CHAR_PATTERN}++("\s*+:)|("{_STRING_CHAR_PATTERN}*+"?)"""


def append_sentinel(json_col: str) -> Column:
    """Append ``SENTINEL_FIELD`` to ``json_col``, or return null if it does not end in a brace."""
    # Trimming scans the whole string and is rarely needed, so skip it where possible.
    raw = F.col(json_col)
    trimmed = F.when(raw.endswith("}"), raw).otherwise(
        F.rtrim(raw, F.lit(_WHITE_SPACE))
    )
    unclosed = F.substring(trimmed.cast("binary"), 1, F.octet_length(trimmed) - 1).cast(
        "string"
    )
    truncated = F.regexp_replace(unclosed, _LONG_NAME_PATTERN, "$1$2$3")
    unclosed = F.when(F.octet_length(raw) > MAX_NAME_LENGTH, truncated).otherwise(
        unclosed
    )
    comma = F.when(
        raw.rlike(rf"\A[{_WHITE_SPACE}]*\{{[{_WHITE_SPACE}]*\}}"), ""
    ).otherwise(",")
    sentinel_suffix = F.concat(
        comma, F.lit(f'"{SENTINEL_FIELD}":"'), _hash(json_col), F.lit('"}')
    )
    return F.when(trimmed.endswith("}"), F.concat(unclosed, sentinel_suffix))


def parse(json_col: str, schema: StructType, max_depth: int = _UNLIMITED) -> Column:
    """Parse ``json_col`` with ``schema``. The result is valid only if ``matches_schema`` holds."""
    validation_fields = {
        SENTINEL_FIELD: StringType(),
        _CORRUPT_RECORD_COLUMN: StringType(),
    }
    options = _PARSER_OPTIONS | {"maxNestingDepth": str(max_depth)}
    return F.from_json(
        append_sentinel(json_col), extend_schema(schema, **validation_fields), options
    )


def matches_schema(json_col: str, parsed: Column) -> Column:
    """Return whether ``parse`` found exactly one object, with all present fields typed correctly."""
    return parsed[_CORRUPT_RECORD_COLUMN].isNull() & parsed[SENTINEL_FIELD].eqNullSafe(
        _hash(json_col)
    )


def is_json_object(json_col: str) -> Column:
    """Return whether ``json_col`` is exactly one standard JSON object; false for null."""
    return matches_schema(json_col, parse(json_col, StructType()))


def _hash(json_col: str) -> Column:
    return F.xxhash64(json_col).cast("string")
