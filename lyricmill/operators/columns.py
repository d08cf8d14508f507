"""Helpers for adding columns that are expensive to compute."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like `withColumn`, but evaluate `value` once per row regardless of later use.

    Predicate pushdown through a projection inlines the projected expression into the filter.
    The optimizer cannot do this through a generator, so explode a single-element array.
    """
    return df.withColumn(name, F.explode(F.array(value)))
