"""Registry of the predefined queries by name, used by the CLI."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from lendrank.plans.workspace import Source
from lendrank.queries import (
    features,
    ingest,
    leads,
    narrations,
    requests,
    scores,
    stages,
    streams,
    training,
)

Query = Callable[[SparkSession, Source], DataFrame]


def get_all_queries() -> dict[str, Query]:
    """Return all public functions in the query modules with the signature `(spark, source)`, keyed by name."""
    modules = (
        stages,
        ingest,
        narrations,
        features,
        training,
        scores,
        leads,
        requests,
        streams,
    )
    return {
        name: query
        for module in modules
        for name, query in discover_queries(module, ["spark", "source"]).items()
    }


def discover_queries(module: ModuleType, param_names: list[str]) -> dict[str, Query]:
    """Return the module's public functions whose parameters exactly match `param_names`, keyed by name."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == param_names
    }
