"""Helpers that build conditional and lookup expressions from Python lists."""

import json
import operator
from collections.abc import Iterable
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def case_when(cases: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a CASE WHEN expression from (condition, value) pairs. The first match wins; null conditions are false."""
    expr = None
    for condition, value in cases:
        expr = F.when(condition, value) if expr is None else expr.when(condition, value)
    return F.lit(default) if expr is None else expr.otherwise(default)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR. Empty input evaluates to false."""
    return reduce(operator.or_, list(conditions) or [F.lit(False)])


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND. Empty input evaluates to true."""
    return reduce(operator.and_, list(conditions) or [F.lit(True)])


def is_true(condition: Column) -> Column:
    """Coalesce a null condition to false, for non-nullable flags."""
    return F.coalesce(condition, F.lit(False))


def array_literal(
    values: Iterable[str | float | None], element_type: str = "string"
) -> Column:
    """Build an array literal, sending the values to the JVM in one Py4J call; `lit` makes several per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def prevent_filter_pushdown(expression: Column) -> Column:
    """Wrap an expensive expression so that a downstream filter does not evaluate it again. The value is unchanged.

    Spark pushes a filter below a projection by inlining the projected expression into the predicate. It cannot do so
    through `explode`, so exploding a single-element array acts as an optimization barrier.
    """
    return F.explode(F.array(expression))
