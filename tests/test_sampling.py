"""Tests for sampling and approximate aggregates: guarantees and independence from partitioning."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from lyricmill.operators import joins, preparation, ranking, sampling
from lyricmill.plans import examples, features, terms, terms_sql
from tests.support import assert_rows_equal, create_dataframe, collect_sorted_tuples


@pytest.fixture(params=["sample", "awkward"])
def warehouse(request):
    return request.getfixturevalue(request.param)


def assert_stratified_split(rows: list[tuple]) -> None:
    """Assert that (id, class, is_train) rows are about 80% training per class and per half by id."""
    flags_by_group = defaultdict(list)
    for index, (_, label, is_train) in enumerate(sorted(rows)):
        flags_by_group["class", label].append(is_train)
        flags_by_group["half", 2 * index // len(rows)].append(is_train)
    for flags in flags_by_group.values():
        assert abs(sum(flags) - 0.8 * len(flags)) <= 2 * math.sqrt(len(flags)) + 1


@pytest.mark.parametrize(
    "rows, training", [(0, 0), (1, 1), (4, 4), (5, 4), (11, 9), (35, 28)]
)
def test_exact_split_sizes(spark, rows, training):
    flags = [
        flag
        for _, flag in collect_sorted_tuples(
            sampling.exact_split(spark.range(rows), ["id"])
        )
    ]
    assert (len(flags), sum(flags)) == (rows, training)


@pytest.mark.parametrize("draw", [sampling.exact_split, sampling.shuffle_rows])
def test_sampling_depends_on_seed_not_partitioning(spark, monkeypatch, draw):
    baseline = collect_sorted_tuples(draw(spark.range(0, 500, numPartitions=1), ["id"]))
    assert collect_sorted_tuples(draw(spark.range(500), ["id"], seed=7)) != baseline
    monkeypatch.setattr(ranking, "ONE_RANGE_ROWS", 0)
    assert (
        collect_sorted_tuples(draw(spark.range(500).repartition(17), ["id"]))
        == baseline
    )


def test_exact_train_split(spark, warehouse):
    rows = collect_sorted_tuples(examples.exact_train_split(spark, warehouse.path))
    assert sum(flag for *_, flag in rows) == math.ceil(len(rows) * 4 / 5)
    assert_stratified_split(rows)


def test_random_train_split(spark, warehouse):
    rows = collect_sorted_tuples(examples.random_train_split(spark, warehouse.path))
    labeled_sql = "SELECT row_id, group_no, cleaned_lyrics FROM song_features WHERE group_no IS NOT NULL"
    assert [row[:3] for row in rows] == collect_sorted_tuples(
        warehouse.query(labeled_sql).drop_null()
    )
    assert_stratified_split(
        [(row_id, group_no, split == "train") for row_id, group_no, _, split in rows]
    )


def test_split_assignment_is_stable_when_other_rows_are_removed(spark):
    def get_split_assignments(df):
        return set(
            collect_sorted_tuples(
                df.withColumn("trains", sampling.is_in_training_split(["id"]))
            )
        )

    assert get_split_assignments(spark.range(0, 300, 7)) < get_split_assignments(
        spark.range(300)
    )


def test_shuffle_songs(spark, warehouse):
    positions = [
        position
        for *_, position in sorted(
            collect_sorted_tuples(examples.shuffle_songs(spark, warehouse.path))
        )
    ]
    count = len(warehouse.records("song_features"))
    assert sorted(positions) == list(range(count))
    assert abs(np.corrcoef(positions, range(count))[0, 1]) < 5 / math.sqrt(count)


@pytest.mark.parametrize("broadcast_rows", [1, 100])
def test_balance_classes_keeps_first_rows_per_class(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    df = create_dataframe(
        spark, enumerate([*"cbacbcabcc", None]), "id int, genre string"
    )
    assert_rows_equal(
        sampling.balance_classes(df, "genre", "id"), [*enumerate("cbacb"), (6, "a")]
    )


@pytest.mark.parametrize(
    "length, cut", [(None, ["day one", "night t"]), (4, ["day ", "nigh"])]
)
def test_texts_are_truncated_to_same_length(spark, length, cut):
    texts_df = create_dataframe(spark, [("night train",), ("day one",)], "text string")
    assert_rows_equal(
        preparation.truncate_to_shortest(texts_df, "text", length), zip(cut)
    )


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_vocabulary_estimates(spark, request, tables):
    warehouse = request.getfixturevalue(tables)
    exact_counts = warehouse.query(f"""
        SELECT grouping(genre) = 1, if(grouping(genre) = 1, 'all', genre) AS name,
               count(DISTINCT row_id), count(DISTINCT term) FILTER (words = 1),
               count(DISTINCT term) FILTER (words = 2)
        FROM song_features LEFT JOIN ({terms_sql.TERM_COUNTS}) USING (row_id)
        GROUP BY ROLLUP (genre) HAVING name IS NOT NULL
    """)
    estimates = collect_sorted_tuples(
        terms.approx_vocabulary_size(spark, warehouse.path)
    )
    for estimate, expected in zip(
        estimates, collect_sorted_tuples(exact_counts), strict=True
    ):
        assert estimate[:3] == expected[:3]
        assert estimate[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_length_quantiles(spark, request, tables):
    warehouse = request.getfixturevalue(tables)
    lengths = defaultdict(list)
    for row in warehouse.records("song_features"):
        if row["genre"] is not None and row["cleaned_lyrics"] is not None:
            lengths[row["genre"]].append(len(row["cleaned_lyrics"]))
    rows = collect_sorted_tuples(
        features.approx_length_quantiles(spark, warehouse.path)
    )
    assert len(rows) == 7 * len(lengths)
    for genre, pct, song_count, length in rows:
        assert song_count == len(lengths[genre]) and length in lengths[genre]
        assert (
            sum(other <= length for other in lengths[genre])
            >= (pct - 1) * song_count / 100
        )
        assert (
            sum(other < length for other in lengths[genre])
            <= (pct + 1) * song_count / 100
        )
