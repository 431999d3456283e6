"""Helpers that prevent repeated evaluation of an expression."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` for ``withColumn`` so it is evaluated once per row, regardless of downstream use.

    Catalyst inlines projected expressions when it pushes a filter below a projection, so an expensive
    parse would be repeated for every reference to its result. A generator blocks this pushdown.
    The value must not be a struct: pruning its fields across two generators breaks the optimizer.
    """
    return F.explode(F.array(value))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once, even inside a conditional branch."""
    return F.transform(F.array(value), body)[0]
