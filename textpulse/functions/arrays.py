"""Helpers for array and struct columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    get,
    inline,
    lit,
    transform,
)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Without this binding, an expression referenced inside a lambda is re-evaluated for every element.
    """
    return transform(array(value), lambda bound: func(bound))[0]


def struct(**fields: Column) -> Column:
    """Build a struct from the named fields, in the order given."""
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def unpack(value: Column) -> Column:
    """Expand a struct into columns, evaluating it once per row.

    Unlike ``value.*``, this stops the optimizer from inlining an expensive expression into downstream filters.
    """
    return inline(array(value))


def length(values: Column | str) -> Column:
    """Return the size of an array, or 0 if it is null."""
    return coalesce(array_size(values), lit(0))


def last_per_run(sorted_array: Column, field: str) -> Column:
    """Keep the last struct in each run of consecutive elements with the same non-null ``field``."""

    def is_run_end(item: Column, next_item: Column) -> Column:
        return item[field].isNotNull() & ~item[field].eqNullSafe(next_item[field])

    return let(
        sorted_array,
        lambda items: F.filter(
            items, lambda item, i: is_run_end(item, get(items, i + 1))
        ),
    )
