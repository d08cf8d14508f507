"""Compute corpus-wide counts of 64-bit keys and return them to each block of the corpus.

This is equivalent to a sum by key joined back to its input, but each row holds a compressed range
of keys at a cost of a few bytes per key. A block sends count requests to the shards that own those
ranges. With very many shards, each row would be nearly empty and the row count would grow
quadratically with corpus size. In that case, blocks send their requests to relays instead. Each
relay merges one wide key range from many blocks and forwards the combined requests. The route
never affects the totals.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lyricmill.llm.blocks import begins_run, lengths_to_offsets
from lyricmill.llm.packed_numbers import pack, pack_ascending, unpack, unpack_ascending
from lyricmill.operators.partitioning import estimate_partition_count
from lyricmill.scratch import materialize, new_scratch_path
from lyricmill.sources.buckets import BucketLayout

REQUEST_SCHEMA = "receiver bigint, asker bigint, keys binary, counts binary"
_RESPONSE_SCHEMA = "receiver bigint, asker bigint, totals binary"

_SOURCE_BYTES_PER_BUCKET = 32 * 2**20


class Hop(NamedTuple):
    """A routing step that partitions keys into `ranges` ranges, each with `relays` receivers."""

    ranges: int
    relays: int

    def ask(
        self, requester_id: int, keys: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        """Build `REQUEST_SCHEMA` rows from distinct, sorted keys and their local counts."""
        range_ids = ((keys >> 32) * self.ranges >> 32).view(np.int64)
        range_starts = np.flatnonzero(begins_run(range_ids))
        relay_index = xxhash.xxh3_64_intdigest(str(requester_id).encode()) % self.relays
        return pa.record_batch(
            {
                "receiver": range_ids[range_starts] * self.relays + relay_index,
                "asker": np.full(len(range_starts), requester_id),
                "keys": [
                    pack_ascending(chunk) for chunk in np.split(keys, range_starts[1:])
                ],
                "counts": [
                    pack(chunk.astype(np.int64))
                    for chunk in np.split(counts, range_starts[1:])
                ],
            }
        )


def plan_route(shards: int, max_fan_out: int) -> list[Hop]:
    """Plan the shortest route to at least `shards` shards, within `max_fan_out` rows per sender."""
    if max_fan_out < 2:
        raise ValueError(f"max_fan_out must be at least 2, not {max_fan_out}")
    num_hops = 1
    while max_fan_out**num_hops < shards:
        num_hops += 1
    fan_out = min(math.ceil(shards ** (1 / num_hops)), max_fan_out)
    return [
        Hop(fan_out**depth, fan_out ** (num_hops - depth))
        for depth in range(1, num_hops + 1)
    ]


def answer_requests(
    questions: DataFrame, remaining_hops: Sequence[Hop]
) -> tuple[DataFrame, int]:
    """Resolve the requests of a route's first hop by forwarding them through `remaining_hops`.

    Returns:
        A DataFrame with one row of `receiver`, `asker` and `totals` per request, to be decoded with
        `read_totals`, and the number of distinct odd keys with a positive total.
    """
    if not remaining_hops:
        totals_df = questions.groupBy("receiver").applyInArrow(
            _sum_counts, f"{_RESPONSE_SCHEMA}, odd_keys bigint"
        )
        totals_df = materialize(totals_df, "totals")
        return (
            totals_df.drop("odd_keys"),
            totals_df.agg(F.sum("odd_keys")).first()[0] or 0,
        )

    # Relays read requests twice, to forward and to respond. Bucketing avoids a second shuffle.
    num_buckets = estimate_partition_count(questions, _SOURCE_BYTES_PER_BUCKET)
    path = new_scratch_path(questions.sparkSession, "questions")
    bucketed_df = BucketLayout(REQUEST_SCHEMA, "receiver", num_buckets).store(
        questions, path
    )
    by_receiver = bucketed_df.groupBy("receiver")
    next_hop = remaining_hops[0]
    forwarded_df = by_receiver.applyInArrow(
        lambda requests: _forward_requests(requests, next_hop), REQUEST_SCHEMA
    )
    responses_df, num_odd_keys = answer_requests(forwarded_df, remaining_hops[1:])
    return (
        by_receiver.cogroup(responses_df.groupBy("asker")).applyInArrow(
            _relay_responses, _RESPONSE_SCHEMA
        ),
        num_odd_keys,
    )


def read_totals(packed_totals: Iterable[bytes]) -> np.ndarray:
    """Decode a requester's `totals`, sorted by `receiver`, into one total per requested key."""
    return np.concatenate([unpack(chunk, np.int64) for chunk in packed_totals])


class _MergedRequests:
    """One receiver's requests, merged into distinct, sorted `keys` and their summed `counts`."""

    def __init__(self, questions: pa.Table):
        requested_keys = [
            unpack_ascending(chunk) for chunk in questions["keys"].to_pylist()
        ]
        self._addresses = questions.select(["receiver", "asker"])
        self._cuts = lengths_to_offsets([len(chunk) for chunk in requested_keys])[1:-1]
        requested_keys = np.concatenate(requested_keys)
        self._order = np.argsort(requested_keys)
        requested_keys.sort()
        self._firsts = np.flatnonzero(begins_run(requested_keys))
        self.keys = requested_keys[self._firsts]
        counts = read_totals(questions["counts"].to_pylist())[self._order]
        self.counts = np.add.reduceat(counts, self._firsts)

    def answers(self, totals: np.ndarray) -> pa.Table:
        """Build one response row per request, given one total per distinct key."""
        request_totals = np.empty(len(self._order), np.int64)
        request_totals[self._order] = np.repeat(
            totals, np.diff(self._firsts, append=len(request_totals))
        )
        packed_totals = [pack(chunk) for chunk in np.split(request_totals, self._cuts)]
        return self._addresses.append_column("totals", pa.array(packed_totals))


def _sum_counts(questions: pa.Table) -> pa.Table:
    merged = _MergedRequests(questions)
    odd_key_counts = np.zeros(questions.num_rows, np.int64)
    odd_key_counts[0] = np.count_nonzero(merged.keys[merged.counts > 0] & 1)
    return merged.answers(merged.counts).append_column(
        "odd_keys", pa.array(odd_key_counts)
    )


def _forward_requests(questions: pa.Table, hop: Hop) -> pa.Table:
    merged = _MergedRequests(questions)
    relay_id = questions["receiver"][0].as_py()
    return pa.Table.from_batches([hop.ask(relay_id, merged.keys, merged.counts)])


def _relay_responses(questions: pa.Table, replies: pa.Table) -> pa.Table:
    totals = read_totals(replies.sort_by("receiver")["totals"].to_pylist())
    return _MergedRequests(questions).answers(totals)
