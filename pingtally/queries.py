"""Registry of built-in queries by name. Each takes a session and the folder of input tables."""

import inspect

from pingtally.analysis import queries as analysis
from pingtally.estimates import queries as estimates
from pingtally.ingest import queries as ingest
from pingtally.models import queries as models
from pingtally.plans import queries as plans
from pingtally.quality import queries as quality
from pingtally.reports import queries as reports
from pingtally.streaming import queries as streaming

QUERIES = {
    name: function
    for module in (
        reports,
        plans,
        ingest,
        quality,
        streaming,
        analysis,
        estimates,
        models,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
