"""Flatten nested pings into one row per ping and component, for ad hoc analysis."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingtally.functions.arithmetic import any_of
from pingtally.functions.time import submission_date
from pingtally.operators.components import unpivot_components
from pingtally.sources.schemas import COMPONENTS

_VALUE_COLUMNS = (
    "any_failures",
    "failure_reason",
    "success_reason",
    "duration",
    "version",
)


def component_rows(
    pings: DataFrame, components: Sequence[str] = COMPONENTS
) -> DataFrame:
    """Unpivot pings into one row per component with any non-null metric, keeping values as is."""
    id_cols = (
        submission_date(),
        "document_id",
        "submission_timestamp",
        "client_info.client_id",
    )
    unpivoted = unpivot_components(pings, *id_cols, components=components).drop(
        "attempted"
    )
    return unpivoted.filter(
        any_of(F.col(col_name).isNotNull() for col_name in _VALUE_COLUMNS)
    )
