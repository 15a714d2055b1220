"""Registry of named queries for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from portpulse.plans import (
    congestion,
    forecasts,
    links,
    logs,
    modelling,
    samples,
    streams,
    switches,
    traffic,
)


class NamedQuery(NamedTuple):
    """A query function with its description and optional reference SQL."""

    run: Callable[[SparkSession, str], DataFrame]
    purpose: str
    sql: str | None


def named_queries() -> dict[str, NamedQuery]:
    """Return the query modules' public functions by name, each paired with its ``<NAME>_SQL`` constant, if any."""
    return {
        name: NamedQuery(
            function,
            inspect.getdoc(function),
            getattr(module, f"{name.upper()}_SQL", None),
        )
        for module in (
            logs,
            samples,
            traffic,
            congestion,
            switches,
            links,
            modelling,
            forecasts,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
