"""Helpers for expressions over arrays and other nested values."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def nested_literal(
    value: dict | list | tuple, data_type: str = "array<string>"
) -> Column:
    """Build a nested literal. The JSON parsing is constant-folded, and the plan stays small for any number of entries."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def struct_of(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for all its uses in ``body``. Spark does not eliminate common subexpressions in lambdas."""
    # Aggregating an empty array passes the initial value straight to the finish function, with no intermediate array.
    return F.aggregate(
        F.array().cast("array<int>"), value, lambda acc, _: acc, lambda acc: body(acc)
    )


def slice_array(items: Column, start_index: Column, length: Column) -> Column:
    """Return ``length`` items from the 0-based ``start_index``. Inside a lambda, ``slice`` would copy the whole array."""
    return F.transform(
        F.array_repeat(start_index, length), lambda start, offset: items[start + offset]
    )


def index_of(items: Column, value: Column) -> Column:
    """Return the 0-based index of the value's first occurrence, or -1 if absent (for which ``get`` returns null)."""
    return F.array_position(items, value).cast("int") - 1


def find_first(items: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the first item that satisfies the predicate, or null if none does."""
    return F.get(F.filter(items, predicate), 0)
