"""Helpers that control how often Spark evaluates an expression."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass the result to ``func``.

    An expression referenced inside the lambda of a higher-order function is re-evaluated for every
    element, which makes the cost quadratic in document length.
    """
    return F.get(F.transform(F.array(value), func), 0)


def with_pushdown_barrier(value: Column) -> Column:
    """Block predicate pushdown so that downstream filters reuse ``value`` without recomputing it.

    Spark pushes a filter below a projection by inlining the projected expression, but never below
    the generator that produces its input. Use at most one per ``select``.
    """
    return F.explode(F.array(value))


def typed_literal(value: list | dict, data_type: str) -> Column:
    """Convert nested Python data to a single literal of the given array, map or struct type."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
