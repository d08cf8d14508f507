"""Test multi-hop count aggregation against a plain sum by key."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lyricmill.llm.count_totals import (
    REQUEST_SCHEMA,
    answer_requests,
    read_totals,
    plan_route,
)
from tests.support import create_dataframe


@given(st.integers(1, 10**8), st.integers(2, 4096))
def test_route_covers_all_shards_with_bounded_fan_out(num_shards, max_fan_out):
    route = plan_route(num_shards, max_fan_out)
    range_counts = [1, *(hop.ranges for hop in route)]
    assert range_counts[-1] >= num_shards
    assert {hop.ranges * hop.relays for hop in route} == {range_counts[-1]}
    for prev_count, next_count in zip(range_counts, range_counts[1:]):
        assert next_count % prev_count == 0 and next_count // prev_count <= max_fan_out


@pytest.mark.parametrize("max_fan_out", [25, 5])
def test_each_block_receives_global_totals_for_its_keys(spark, max_fan_out):
    rng = np.random.default_rng(1)
    key_pool = rng.integers(0, 2**64, 500, np.uint64)
    boundary_keys = np.array([0, 2**64 - 1], np.uint64)
    first_hop, *remaining_hops = plan_route(25, max_fan_out)
    keys_by_block = {}
    batches = []
    expected_totals = Counter()
    for block in range(20):
        keys = np.union1d(rng.choice(key_pool, 15 * block), boundary_keys)
        counts = rng.choice([0, 1, 2**55 + 1], len(keys))
        batches.append(first_hop.ask(block, keys, counts))
        keys_by_block[block] = keys.tolist()
        expected_totals.update(dict(zip(keys_by_block[block], counts.tolist())))
    assert max(batch.num_rows for batch in batches) == max_fan_out

    responses_df, odd_key_count = answer_requests(
        spark.createDataFrame(pa.Table.from_batches(batches)), remaining_hops
    )
    rows = sorted(responses_df.collect())
    assert odd_key_count == sum(key % 2 for key in +expected_totals)
    for block, keys in keys_by_block.items():
        actual_totals = read_totals(
            row["totals"] for row in rows if row["asker"] == block
        )
        assert actual_totals.tolist() == [expected_totals[key] for key in keys]


def test_empty_requests_return_no_responses_on_multi_hop_route(spark):
    responses_df, odd_key_count = answer_requests(
        create_dataframe(spark, [], REQUEST_SCHEMA), plan_route(4, 2)[1:]
    )
    assert (responses_df.count(), odd_key_count) == (0, 0)
