"""Tests for skewed joins in which one hot key accounts for half of the rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lyricmill.operators import joins
from tests.support import assert_rows_equal, create_dataframe, collect_sorted_tuples

SKEWED_ROWS = [(1 if number % 2 else number, number) for number in range(800)] + [
    (None, -1)
]
LOOKUP_ROWS = [
    (1, "hot"),
    (1, "hot again"),
    (2, "rare"),
    (3, "unused"),
    (None, "no key"),
]


@pytest.fixture
def sides(spark):
    return create_dataframe(
        spark, SKEWED_ROWS, "key bigint, id bigint"
    ), create_dataframe(spark, LOOKUP_ROWS, "key bigint, n string")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("broadcast_rows", [0, 100], ids=["salted", "broadcast"])
def test_skew_aware_join_matches_regular_join(sides, monkeypatch, how, broadcast_rows):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    skewed_df, lookup_df = sides
    expected = collect_sorted_tuples(skewed_df.join(lookup_df, "key", how))
    assert_rows_equal(
        joins.skew_aware_join(skewed_df, lookup_df, "key", "id", how), expected
    )


def test_hot_key_is_spread_across_partitions_without_broadcast(sides, no_broadcasts):
    def count_hot_key_partitions(joined_df) -> int:
        key_partitions = collect_sorted_tuples(
            joined_df.select("key", F.spark_partition_id())
        )
        return len({partition_id for key, partition_id in key_partitions if key == 1})

    skewed_df, lookup_df = sides
    assert count_hot_key_partitions(skewed_df.join(lookup_df, "key", "left")) == 1
    assert (
        count_hot_key_partitions(
            joins.skew_aware_join(skewed_df, lookup_df, "key", "id", "left")
        )
        > 1
    )


def test_salted_join_rejects_full_outer_join(sides):
    skewed_df, lookup_df = sides
    with pytest.raises(ValueError, match="cannot be salted"):
        joins.salted_join(
            skewed_df,
            lookup_df,
            "id",
            joins.compute_hot_key_salts(skewed_df.select("key")),
            "full",
        )
