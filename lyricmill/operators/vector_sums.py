"""Distributed summation of dense vectors over a DataFrame."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Number of partial sums merged at each node of the tree aggregation.
FAN_IN = 16
# Partial sums with more values than this in total are merged on the executors before collection.
MAX_COLLECTED_VALUES = 2**17

_VALUES_PER_CHUNK = 2**14


def sum_over_batches(
    rows: DataFrame,
    partitions: int,
    summarize: Callable[[pa.RecordBatch], np.ndarray],
    length: int = 0,
) -> np.ndarray:
    """Sum `summarize` over all Arrow batches of a non-empty DataFrame, using `partitions` tasks.

    Each task emits one partial sum. When there are many, tree aggregation on the executors limits
    how many any one process receives. If the vector `length` (which may be an estimate) is large,
    vectors are summed in chunks across many tasks and the driver collects only the total.
    """
    if partitions > 1 and partitions * length > MAX_COLLECTED_VALUES:
        return _sum_in_chunks(rows.coalesce(partitions), summarize)
    partial_sums = _sum_partitions(rows.coalesce(partitions), summarize)
    while partitions > FAN_IN:
        partitions = math.ceil(partitions / FAN_IN)
        partial_sums = _sum_partitions(
            partial_sums.repartition(partitions), _add_vectors
        )
    return _add_vectors(partial_sums.toArrow())


def _sum_partitions(
    rows: DataFrame, summarize: Callable[[pa.RecordBatch], np.ndarray]
) -> DataFrame:
    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(summarize(batch) for batch in batches if batch.num_rows)
        if isinstance(total, np.ndarray):
            yield pa.record_batch({"vector": [total.tobytes()]})

    return rows.mapInArrow(sum_partition, "vector binary")


def _sum_in_chunks(
    rows: DataFrame, summarize: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray:
    def sum_and_chunk_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = sum(summarize(batch) for batch in batches if batch.num_rows)
        if isinstance(total, np.ndarray):
            for offset in range(0, len(total), _VALUES_PER_CHUNK):
                chunk = total[offset : offset + _VALUES_PER_CHUNK]
                yield pa.record_batch({"first": [offset], "vector": [chunk.tobytes()]})

    def sum_chunks(chunks: pa.Table) -> pa.Table:
        return pa.table(
            {"first": chunks["first"][:1], "vector": [_add_vectors(chunks).tobytes()]}
        )

    chunks = rows.mapInArrow(sum_and_chunk_partition, "first bigint, vector binary")
    totals = (
        chunks.groupBy("first")
        .applyInArrow(sum_chunks, chunks.schema)
        .toArrow()
        .sort_by("first")
    )
    return np.concatenate(
        [np.frombuffer(chunk.as_buffer()) for chunk in totals["vector"]]
    )


def _add_vectors(partial_sums: pa.RecordBatch | pa.Table) -> np.ndarray:
    return sum(np.frombuffer(vector.as_buffer()) for vector in partial_sums["vector"])
