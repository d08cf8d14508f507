"""Distributed row numbering that avoids moving a whole table or class into one partition."""

from __future__ import annotations

import json
import operator
from collections import Counter
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from lyricmill.functions.arrays import array_literal
from lyricmill.functions.randomness import random_fraction
from lyricmill.session import get_task_slots

# Tables with at most this many rows are numbered as a single range.
ONE_RANGE_ROWS = 20_000

_ROWS_PER_RANGE = 250_000
_RANGES_PER_SLOT = 8
_MAX_RANGES = 2**16


def with_position(
    rows: DataFrame,
    order: Sequence[str],
    group_by: Sequence[str] = (),
    name: str = "position",
    row_count: int | None = None,
) -> DataFrame:
    """Add a 0-based row number within each `group_by` group, sorted ascending by `order`.

    The table is range-partitioned on sampled boundaries into ranges of roughly equal size, so a
    large group spans many ranges. Each range is numbered independently, then offset by the group's
    row count in the preceding ranges. Sampling affects only load balancing, never the result.

    The key columns are read up to four times and the others once, so materialize the input if its
    keys are expensive to compute.

    Args:
        order: numeric or string columns that together are unique within a group.
        row_count: the exact or approximate row count, if known. Avoids a `count()` action.
    """
    sort_key = F.struct(*group_by, *order)
    bounds = _sample_range_bounds(
        rows, sort_key, rows.count() if row_count is None else row_count
    )
    bounds_array = array_literal(
        bounds, ArrayType(rows.select(*group_by, *order).schema)
    )
    bucketed = rows.withColumn(
        "_range", _count_below(bounds_array, len(bounds), sort_key)
    )
    range_id = F.col("_range")

    def in_boundary_group(bound_idx: Column) -> Column:
        matches = [
            F.col(column).eqNullSafe(F.get(bounds_array, bound_idx)[column])
            for column in group_by
        ]
        return reduce(operator.and_, matches, F.lit(True))

    offsets = [0] * (len(bounds) + 1)
    if bounds:
        # Only the last group in a range can continue into the next range.
        boundary_counts = dict(
            bucketed.groupBy("_range")
            .agg(F.count_if(in_boundary_group(range_id)))
            .collect()
        )
        running_counts = Counter()
        for bound_idx, bound in enumerate(bounds):
            group_key = tuple(bound.get(column) for column in group_by)
            running_counts[group_key] += boundary_counts.get(bound_idx, 0)
            offsets[bound_idx + 1] = running_counts[group_key]

    offset = F.when(
        in_boundary_group(range_id - 1),
        array_literal(offsets, "array<bigint>")[range_id],
    ).otherwise(0)
    local_row_number = F.row_number().over(
        Window.partitionBy("_range", *group_by).orderBy(*order)
    )
    return bucketed.withColumn(name, offset + local_row_number - 1).drop("_range")


def zip_by_position(
    left: DataFrame,
    right: DataFrame,
    left_order: Sequence[str],
    right_order: Sequence[str],
    name: str = "pos",
) -> DataFrame:
    """Inner join two tables on row number, dropping the extra rows of the longer table."""
    numbered = with_position(left, left_order, name=name)
    return numbered.join(with_position(right, right_order, name=name), name)


def _sample_range_bounds(
    rows: DataFrame, sort_key: Column, row_count: int
) -> list[dict]:
    """Sample up to roughly `_MAX_RANGES` sort keys as range upper bounds, in ascending order."""
    if row_count <= ONE_RANGE_ROWS:
        return []
    num_ranges = max(
        row_count / _ROWS_PER_RANGE,
        get_task_slots(rows.sparkSession) * _RANGES_PER_SLOT,
    )
    keys = rows.select(sort_key.alias("key"))
    sampled = keys.filter(
        random_fraction(["key"], "cuts") < min(num_ranges, _MAX_RANGES) / row_count
    )
    return json.loads(
        sampled.agg(F.to_json(F.sort_array(F.collect_set("key")))).first()[0]
    )


def _count_below(sorted_array: Column, length: int, value: Column) -> Column:
    """Count the elements of an ascending array that are less than `value`, using binary search."""
    strides = [2**power for power in reversed(range(length.bit_length()))]

    def advance(count: Column, stride: Column) -> Column:
        candidate = count + stride
        return F.when(F.get(sorted_array, candidate - 1) < value, candidate).otherwise(
            count
        )

    return F.aggregate(array_literal(strides, "array<int>"), F.lit(0), advance)
