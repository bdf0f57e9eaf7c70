"""The named queries, each a function of a session and a folder of input tables."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from closebell.audits import queries as audits
from closebell.ingest import queries as ingest
from closebell.models import queries as models
from closebell.plans import queries as plans
from closebell.reports import queries as reports
from closebell.risk import queries as risk
from closebell.streaming import queries as streaming


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Every public function of the packages' ``queries`` modules, by name."""
    return {
        name: function
        for module in (plans, ingest, audits, reports, risk, models, streaming)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
