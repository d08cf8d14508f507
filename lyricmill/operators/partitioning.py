"""Repartitioning helpers that parallelize work that is compute-heavy relative to its input size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lyricmill.session import get_task_slots, get_target_partitions

# Typical maximum size of a Parquet row group, which cannot be split across tasks.
ROW_GROUP_BYTES = 128 * 2**20


def repartition_evenly(
    rows: DataFrame, *key: str, regrouped: bool = False
) -> DataFrame:
    """Repartition rows evenly before a fan-out step such as an explode.

    An explicit partition count stops adaptive query execution from coalescing the small partitions.
    Hashing the key stops Spark from treating this shuffle as redundant with one on the same key.

    Args:
        regrouped: whether the exploded rows will be grouped by `key`. If so, they are partitioned
            by the key itself, so the aggregation needs no shuffle. Each task then runs both the
            partial and final aggregation, and therefore gets half as many rows.
    """
    if regrouped:
        return rows.repartition(2 * get_target_partitions(rows.sparkSession), *key)
    return rows.repartition(get_target_partitions(rows.sparkSession), F.xxhash64(*key))


def repartition_if_small(scan: DataFrame, key: str) -> DataFrame:
    """Repartition by `key` if the input files are too small to give half the cores a row group.

    A larger scan is returned unchanged to avoid a shuffle.
    """
    spark = scan.sparkSession
    task_slots = get_task_slots(spark)
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    is_small = 2 * estimate_source_bytes(scan) < task_slots * min(
        split_bytes, ROW_GROUP_BYTES
    )
    return scan.repartition(task_slots, key) if is_small else scan


def estimate_source_bytes(rows: DataFrame) -> int:
    """Estimate the total stored size of the plan's sources, ignoring those of unknown size."""
    default_size = (
        rows.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    return sum(size for size in sizes if size < default_size)


def estimate_partition_count(rows: DataFrame, target_bytes: int) -> int:
    """Return enough partitions to use every core and limit each to about `target_bytes` of input."""
    return max(
        get_target_partitions(rows.sparkSession),
        math.ceil(estimate_source_bytes(rows) / target_bytes),
    )
