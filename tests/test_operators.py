"""Test the generic operators against brute-force results on skewed data (one key has >= 1/3 of rows)."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lyricmill.operators import (
    edit_distance,
    grouping,
    joins,
    ranking,
    rosters,
    vector_sums,
)
from lyricmill.operators.corpus import deduplicate_files
from tests.support import (
    assert_rows_equal,
    create_dataframe,
    get_shuffle_row_counts,
    collect_sorted_tuples,
)


def reference_edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for row, left_char in enumerate(left, 1):
        diagonal, costs[0] = costs[0], row
        for column, right_char in enumerate(right, 1):
            min_cost = min(
                costs[column] + 1,
                costs[column - 1] + 1,
                diagonal + (left_char != right_char),
            )
            diagonal, costs[column] = costs[column], min_cost
    return costs[-1]


def misspell(name: str, num_edits: int, alphabet: str, rng: random.Random) -> str:
    for _ in range(num_edits):
        index = rng.randrange(len(name) + 1)
        name = (
            name[:index]
            + rng.choice(["", *alphabet])
            + name[index + rng.randrange(2) :]
        )
    return name


@pytest.mark.parametrize("within", [[], ["genre"], ["genre", "flag"]])
@pytest.mark.parametrize("partitions", [1, 17])
def test_with_position_across_many_range_partitions(
    spark, monkeypatch, within, partitions
):
    monkeypatch.setattr(ranking, "ONE_RANGE_ROWS", 0)
    rng = random.Random(3)
    genres = ["rock"] * 40 + [None] * 20 + [f'é"{number}' for number in range(40)]
    rows = [
        {
            "genre": rng.choice(genres),
            "flag": n % 2,
            "name": rng.choice("aé𝐀￮"),
            "id": n,
        }
        for n in rng.sample(range(-(2**60), 2**60), 3000)
    ]
    df = create_dataframe(spark, rows, "genre string, flag int, name string, id bigint")
    ranked_df = ranking.with_position(
        df.repartition(partitions), ["name", "id"], within
    )

    group_counts, expected = Counter(), []
    for row in sorted(rows, key=lambda row: (row["name"], row["id"])):
        group_key = tuple(row[column] for column in within)
        expected.append((row["id"], group_counts[group_key]))
        group_counts[group_key] += 1
    assert_rows_equal(ranked_df.select("id", "position"), expected)


def test_with_position_splits_large_group_across_partitions(spark):
    songs_df = spark.range(2_000_000).withColumn("genre", F.lit("rock"))
    ranked_df = ranking.with_position(songs_df, ["id"], ["genre"])
    mismatch_count = F.count_if(F.col("position") != F.col("id"))
    partition_stats = collect_sorted_tuples(
        ranked_df.groupBy(F.spark_partition_id()).agg(F.count("*"), mismatch_count)
    )
    assert all(
        row_count < 2_000_000 / 2 and not mismatches
        for _, row_count, mismatches in partition_stats
    )


@pytest.mark.parametrize("limit", [3, 1200])
def test_top_n_per_key(spark, limit):
    df = spark.range(6000).withColumn("key", F.greatest(F.col("id") % 9, F.lit(5)))
    top_df = grouping.top_n_per_key(df, ["key"], [F.desc("id")], limit)
    expected = [
        (row_id, key, rank)
        for key in range(5, 9)
        for rank, row_id in enumerate(
            (n for n in range(5999, -1, -1) if max(n % 9, 5) == key), 1
        )
        if rank <= limit
    ]
    assert_rows_equal(top_df, expected)


def test_salted_join_salts_hot_key_and_matches_plain_join(spark):
    songs_df = spark.range(3000).withColumn(
        "artist", F.expr("if(id % 3 = 0, 0, nullif(id % 50, 7))")
    )
    genre_rows = [(0, "rock"), (0, "blues"), (4, "rap"), (99, "edm")]
    genres_df = create_dataframe(spark, genre_rows, "artist bigint, genre string")
    salts_df = joins.compute_hot_key_salts(songs_df.select("artist"))
    assert collect_sorted_tuples(salts_df) == [(0, 3)]
    assert_rows_equal(
        joins.salted_join(songs_df, genres_df, "id", salts_df),
        collect_sorted_tuples(songs_df.join(genres_df, "artist")),
    )


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_deduplicate_files_keeps_latest_version(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    expected = [
        (2, "rock", "a.txt", 9),
        (4, "rap", "a.txt", 0),
        (5, "rock", "A.txt", 0),
    ]
    rows = [*expected, (1, "rock", "a.txt", 9), (3, "rock", "a.txt", 8)]
    files_df = create_dataframe(
        spark, rows, "doc_id int, genre string, song string, saved_at int"
    )
    assert_rows_equal(deduplicate_files(files_df), expected)


def test_only_small_tables_are_collected(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 10)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    assert len(joins.collect_if_small(spark.range(10))) == 10
    assert joins.collect_if_small(spark.range(11)) is None
    assert joins.collect_if_small(spark.range(2).select(F.lit("x" * 600))) is None


def test_nearest_matches_equal_the_best_of_all_pairs(spark):
    """Short names from a five-character alphabet form dense blocks; long names split only at branch points."""
    rng, alphabet = random.Random(5), "abé𝐀 "
    lengths = [*range(9)] * 25 + [
        11,
        12,
        13,
        20,
        *range(24, 28),
        *range(62, 67),
        90,
        127,
        128,
        129,
    ]
    base_names = ["".join(rng.choices(alphabet, k=length)) for length in lengths]
    base_names += ["a" * 40, "ab" * 25, "b" * 20 + "a" * 30]
    song_counts = {
        misspell(base, n, alphabet, rng): rng.randrange(3)
        for base in base_names
        for n in (0, 1)
    }
    query_names = {
        misspell(base, edits, alphabet, rng)
        for base in base_names
        for edits in (1, 2, 2, 2, 2, 3)
    }
    matches_df = edit_distance.find_nearest_matches(
        create_dataframe(spark, zip(query_names), "name string"),
        "name",
        create_dataframe(spark, song_counts.items(), "other string, songs int"),
        "other",
        [F.desc("songs"), F.asc("other")],
    )

    expected = []
    for name in query_names:
        candidates = [
            other for other in song_counts if abs(len(name) - len(other)) <= 2
        ]
        ranked = sorted(
            (reference_edit_distance(name, other), -song_counts[other], other)
            for other in candidates
        )
        edits, _, nearest = ranked[0] if ranked else (None, None, None)
        if edits in (0, 1, 2):
            expected.append((name, nearest, song_counts[nearest], edits))
    assert_rows_equal(matches_df, expected)


@pytest.mark.parametrize("crowd", [0, 2])
def test_nearest_matches_are_unchanged_in_dense_blocks(
    spark, monkeypatch, no_broadcasts, crowd
):
    monkeypatch.setattr(edit_distance, "_CROWD", crowd)
    test_nearest_matches_equal_the_best_of_all_pairs(spark)


def test_nearest_matches_handle_two_edits_at_any_position_and_length(spark):
    def generate_edits(names: set[str]) -> set[str]:
        splits = [(name[:i], name[i:]) for name in names for i in range(len(name) + 1)]
        return {
            a + inserted + b[num_deleted:]
            for a, b in splits
            for inserted in ("", "𝐀")
            for num_deleted in (0, 1)
        }

    reference_names = [
        "".join(chr(0x100 + 16 * length + i) for i in range(length))
        for length in range(14)
    ]
    query_df = create_dataframe(
        spark, zip(generate_edits(generate_edits(set(reference_names)))), "a string"
    )
    reference_df = create_dataframe(spark, zip(reference_names), "b string")
    matches_df = edit_distance.find_nearest_matches(
        query_df, "a", reference_df, "b", [F.asc("b")]
    )
    expected = [
        (a, *min((reference_edit_distance(a, b), b) for b in reference_names))
        for (a,) in collect_sorted_tuples(query_df)
    ]
    assert_rows_equal(matches_df.select("a", "distance", "b"), expected)


def test_nearest_matches_ignore_nulls_and_deduplicate_names(spark):
    query_df = create_dataframe(
        spark, zip([None, "", "nova", "nova", "far from all"]), "a string"
    )
    reference_df = create_dataframe(
        spark, zip([None, "x", "novas", "novas"]), "b string"
    )
    matches_df = edit_distance.find_nearest_matches(
        query_df, "a", reference_df, "b", [F.asc("b")]
    )
    assert_rows_equal(matches_df, [("", "x", 1), ("nova", "novas", 1)])


def test_names_in_sparse_blocks_shuffle_few_blocking_keys(spark, no_broadcasts):
    rng = random.Random(7)
    alphabet = "abcdefghijklmnop"
    reference_names = ["".join(rng.choices(alphabet, k=20)) for _ in range(200)]
    query_df = create_dataframe(
        spark,
        [[misspell(name, 2, alphabet, rng)] for name in reference_names],
        "a string",
    )
    reference_df = create_dataframe(spark, zip(reference_names), "b string")
    matches_df = edit_distance.find_nearest_matches(
        query_df, "a", reference_df, "b", [F.asc("b")]
    )
    assert len(matches_df.collect()) == len(reference_names)
    assert 0 < sum(get_shuffle_row_counts(matches_df)) < 60 * len(reference_names)


def test_unmatched_name_halves_are_not_shuffled(spark, no_broadcasts):
    rng = random.Random(8)
    query_names = ["".join(rng.choices("abcdefgh", k=20)) for _ in range(200)]
    reference_names = ["".join(rng.choices("stuvwxyz", k=20)) for _ in range(200)]
    query_df = create_dataframe(
        spark, zip([*query_names, None, "", "nova lux", "nova lux"]), "a string"
    )
    reference_df = create_dataframe(
        spark, zip([*reference_names, None, "x", "nova luxe"]), "b string"
    )
    matches_df = edit_distance.find_nearest_matches(
        query_df, "a", reference_df, "b", [F.asc("b")]
    )
    assert sorted(map(tuple, matches_df.collect())) == [
        ("", "x", 1),
        ("nova lux", "nova luxe", 1),
    ]
    assert 0 < sum(get_shuffle_row_counts(matches_df)) < len(query_names)


def test_long_common_prefix_does_not_inflate_candidate_pairs(spark):
    rng = random.Random(6)
    suffix_sets = [
        {"".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(400)}
        for _ in range(2)
    ]

    def count_candidate_pairs(length: int) -> int:
        prefix = ("the grand orchestra of " * 3)[: length - 7] + "_"
        query_df, reference_df = (
            create_dataframe(
                spark, [[prefix + suffix] for suffix in suffixes], "a string"
            )
            for suffixes in suffix_sets
        )
        pairs_df = edit_distance.generate_candidate_pairs(
            query_df, "a", reference_df.toDF("b"), "b", [F.asc("b")]
        )
        return pairs_df.count()

    assert count_candidate_pairs(72) <= 1.05 * count_candidate_pairs(62) < 1000


def test_vectors_are_summed_with_tree_aggregation(spark, monkeypatch):
    monkeypatch.setattr(vector_sums, "FAN_IN", 3)

    def compute_count_and_sum(batch):
        values = batch["id"].to_numpy().astype(float)
        return np.array([len(values), values.sum()])

    df = spark.range(0, 1000, numPartitions=12).filter("id >= 200")
    assert list(vector_sums.sum_over_batches(df, 12, compute_count_and_sum)) == [
        800,
        sum(range(200, 1000)),
    ]


def test_long_vector_sum_collects_only_the_total(spark, monkeypatch):
    df = spark.range(0, 1000, numPartitions=6).filter("id >= 200")
    vector = np.arange(50_000.0)
    collected_tables = []
    original_to_arrow = type(df).toArrow

    def spy_to_arrow(table):
        collected_tables.append(original_to_arrow(table))
        return collected_tables[-1]

    monkeypatch.setattr(type(df), "toArrow", spy_to_arrow)
    total = vector_sums.sum_over_batches(
        df, 6, lambda batch: len(batch) * vector, len(vector)
    )
    np.testing.assert_array_equal(total, 800 * vector)
    assert sum(table.nbytes for table in collected_tables) < 1.1 * vector.nbytes


def test_roster_parts_concatenate_to_single_line(spark):
    artists = sorted(["", " x", "é", *(f"artist {number}" for number in range(20))])
    artists_df = create_dataframe(
        spark, [("rock", artist) for artist in artists], "genre string, artist string"
    )
    expected = [
        ("rock", n, ",".join(artists[10 * n :][:10]) + terminator)
        for n, terminator in enumerate(",,\n")
    ]
    assert_rows_equal(
        rosters.build_roster_parts(artists_df, names_per_part=10), expected
    )


def test_tidy_rosters_trim_names_and_drop_empty_ones(spark):
    body = "Kay-Z,kayz,K.A.Y.Z, kayz,,..."
    files_df = create_dataframe(
        spark, [("a/rap.txt", body)], "file_path string, body string"
    )
    expected_untrimmed = [("rap", "kayz", 3), ("rap", " kayz", 1), ("rap", "", 1)]
    assert_rows_equal(rosters.deduplicate_names(files_df), expected_untrimmed)
    assert_rows_equal(
        rosters.deduplicate_names(files_df, tidy=True), [("rap", "kayz", 4)]
    )
