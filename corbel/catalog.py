"""Every analysis runner, found by name: ``<name>_at(spark, root)`` in the plan modules."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from corbel.plans import (
    arrival_forecast,
    booking_loads,
    delay_model,
    film_search,
    films,
    flights,
    hotels,
    journeys,
    landing,
    records,
    text,
    warehouse,
    widecolumn,
    workforce,
)
from corbel.streaming import sessions, topics

MODULES = (
    hotels,
    warehouse,
    landing,
    booking_loads,
    workforce,
    films,
    film_search,
    flights,
    journeys,
    delay_model,
    arrival_forecast,
    text,
    records,
    topics,
    sessions,
    widecolumn,
)

Runner = Callable[[SparkSession, str], DataFrame]


def runners() -> dict[str, Runner]:
    """Analysis name -> function of ``(spark, root)`` returning its result."""
    found: dict[str, Runner] = {}
    for module in MODULES:
        for attr, fn in inspect.getmembers(module, inspect.isfunction):
            if attr.endswith("_at") and fn.__module__ == module.__name__:
                found[attr[: -len("_at")]] = fn
    return dict(sorted(found.items()))


def describe(name: str) -> str:
    """First line of the analysis' documentation."""
    fn = runners()[name]
    base = getattr(inspect.getmodule(fn), name, fn)
    doc = inspect.getdoc(fn) or inspect.getdoc(base) or ""
    return doc.splitlines()[0] if doc else ""
