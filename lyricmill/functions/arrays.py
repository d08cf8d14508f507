"""Helpers for array column expressions."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row and pass it to `body`.

    Spark re-evaluates an expression wherever a lambda references it, which would make array
    operations quadratic in the array length.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def array_literal(values: list, data_type: str | DataType) -> Column:
    """Build a typed array literal. Unlike `lit`, this supports empty lists and dicts (structs)."""
    return F.from_json(F.lit(json.dumps(values)), data_type)


def array_sum(values: Column) -> Column:
    """Sum the non-null elements of an array from left to right, as a double."""
    zero = F.lit(0.0)
    return F.aggregate(values, zero, lambda acc, x: acc + F.coalesce(x, zero))
