"""Helpers for building column expressions over arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Catalyst otherwise inlines a named column into the lambda functions that use it and re-evaluates it per element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def scan(
    values: Column, initial: Column, merge: Callable[[Column, Column], Column]
) -> Column:
    """Fold ``values`` with ``merge``, returning ``initial`` followed by each successive accumulator value."""
    return F.aggregate(
        values,
        F.array(initial),
        lambda acc, value: F.array_append(acc, merge(F.element_at(acc, -1), value)),
    )
