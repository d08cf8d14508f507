"""Tests for files and stored tables: lossless round trips and state after interrupted writes."""

from __future__ import annotations

import random
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lyricmill import scratch
from lyricmill.sources import feature_csv, stored_tables, text_files
from lyricmill.sources.outputs import Output
from lyricmill.sources.stored_tables import AppendTable, CountTable, KeyedTable
from tests.support import (
    assert_rows_equal,
    read_csv_output,
    create_dataframe,
    session_settings,
    get_shuffle_row_counts,
    collect_sorted_tuples,
)

SONGS_SCHEMA = "genre string, song string, lyrics string"


@pytest.fixture
def output(spark, tmp_path) -> Output:
    return Output(spark, str(tmp_path / "out put"))


def test_interrupted_write_keeps_previous_version_current(spark, output):
    def write_then_fail(path: str) -> None:
        spark.range(5).write.parquet(path)
        raise InterruptedError

    with pytest.raises(FileNotFoundError):
        output.current()
    output.publish_table(spark.range(2))
    with pytest.raises(InterruptedError):
        output.publish(write_then_fail)
    assert output.read_table("id bigint").count() == 2
    output.publish_table(spark.range(3))
    assert output.read_table("id bigint").count() == 3
    assert [version.number for version in output.finished()] == [3, 1]


@pytest.mark.parametrize("by_genre", [False, True])
def test_keyed_table_upserts_and_deletes_match_dict(
    spark, output, monkeypatch, by_genre
):
    monkeypatch.setattr(stored_tables, "LAYERS_PER_FOLD", 2)
    table = KeyedTable(output, SONGS_SCHEMA, ["genre", "song"], by_genre)
    keys = [(genre, song) for genre in ("r&b/soul", "007", "") for song in "abc"]
    rng, expected = random.Random(1), {}
    assert table.read().count() == 0
    for step in range(6):
        changes = {
            key: rng.choice([f"text {step}", None, "gone"])
            for key in rng.sample(keys, 4)
        }
        changes_df = create_dataframe(
            spark, [(*key, text) for key, text in changes.items()], SONGS_SCHEMA
        )
        table.upsert(changes_df, delete_where=F.col("lyrics") == "gone")
        expected = {
            key: text for key, text in (expected | changes).items() if text != "gone"
        }
        assert_rows_equal(
            table.read(), [(*key, text) for key, text in expected.items()]
        )
    table.compact()
    assert_rows_equal(
        table.last_change(), [(*key, text) for key, text in expected.items()]
    )


def test_batch_replay_is_idempotent(spark, output, monkeypatch):
    monkeypatch.setattr(stored_tables, "LAYERS_PER_FOLD", 2)
    schema = "term string, n bigint"
    count_table = CountTable(output / "counts", schema, ["term"])
    append_table = AppendTable(output / "log", schema)
    for batch_id in (0, 0, 1, 2, 2):
        batch_df = create_dataframe(spark, [("la", 1), (f"only {batch_id}", 5)], schema)
        count_table.add(batch_df, batch_id)
        append_table.append(batch_df, batch_id)
    count_table.compact()
    count_table.add(batch_df, batch_id)
    assert_rows_equal(
        count_table.read(), [("la", 3), ("only 0", 5), ("only 1", 5), ("only 2", 5)]
    )
    assert append_table.read().count() == 6


def test_compaction_bounds_layer_count_and_write_amplification(spark, output):
    table = CountTable(output, "id bigint, n bigint", ["id"])
    num_batches, batch_size = 18, 2000
    for batch in range(num_batches):
        table.add(
            spark.range(batch * batch_size, (batch + 1) * batch_size, 1, 1).withColumn(
                "n", F.col("id")
            )
        )
    current_df = table.read()
    assert current_df.count() == num_batches * batch_size
    assert len({Path(file).parent for file in current_df.inputFiles()}) <= 6
    rows_written = sum(
        pq.read_metadata(file).num_rows for file in Path(output.path).rglob("*.parquet")
    )
    assert rows_written <= 3 * num_batches * batch_size


def test_small_batch_does_not_shuffle_stored_table(spark, output):
    table = KeyedTable(output, "id bigint, version int", ["id"])
    for version in range(3):
        table.upsert(spark.range(20_000).withColumn("version", F.lit(version)))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        newer_df = table.newer_rows(
            create_dataframe(spark, [(7, 3), (8, 1)], table.schema), ["version"]
        )
        assert [(row.id, row.stored.version) for row in newer_df.collect()] == [(7, 2)]
    assert 0 < max(get_shuffle_row_counts(newer_df)) <= 10


def test_scratch_tables_are_deleted_on_exit(spark):
    with scratch.ScratchSpace(spark, "numbers") as scratch_space:
        (file,) = scratch_space.materialize(spark.range(0, 3, 1, 1)).inputFiles()
        assert Path(file.removeprefix("file://")).exists()
    assert not Path(file.removeprefix("file://")).exists()


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(3), "numbers")
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert materialized_df.count() == 3 and all(
        file.startswith(checkpoint_uri) for file in materialized_df.inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(
            SimpleNamespace(conf={}, sparkContext=cluster_context)
        )


def test_csv_round_trip_preserves_special_characters(spark, output):
    rng = random.Random(2)
    fragments = [
        *" ,\"\\\n\r\t#é😀\ufeff\x00\x1a\x85\u2028'",
        "\r\n",
        '""',
        "null",
        "NaN",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(3000)]
    numbers = [0.1, -0.0, 5e-324, float("inf"), float("-inf"), float("nan"), None]
    rows = [
        (n, text, rng.choice(numbers), text)
        for n, text in enumerate([*texts, "x," * 10**6])
    ]
    schema = "id bigint, text string, number double, last string"
    path = output.publish(
        lambda path: feature_csv.write_csv(create_dataframe(spark, rows, schema), path)
    )

    expected = [(n, text or None, number, text or None) for n, text, number, _ in rows]
    assert_rows_equal(feature_csv.read_csv(spark, path, schema), expected)
    _, records = read_csv_output(spark, Path(output.path))
    assert {int(record[0]): record[3] for record in records} == {
        row[0]: row[3] for row in rows
    }


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    lines = [f"line {number}" if number % 7 else "" for number in range(5000)]
    (tmp_path / "a+b 100%.txt").write_bytes("\r\n".join(lines).encode())
    (tmp_path / "short.txt").write_bytes("é\r\rlast\n".encode())
    (tmp_path / "notes.md").write_text("ignored")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        rows = collect_sorted_tuples(text_files.read_lines(spark, str(tmp_path)))
    actual = sorted((Path(path).name, line_no, line) for path, line_no, line in rows)
    lines_by_file = {"a+b 100%.txt": lines, "short.txt": ["é", "", "last"]}
    assert actual == [
        (name, *pair)
        for name, file_lines in lines_by_file.items()
        for pair in enumerate(file_lines)
    ]


def test_list_files_round_trip(spark, tmp_path):
    lines = [
        (-4, 10, "\ufeffmarked"),
        (-4, 30, ""),
        (-4, 20, " é\u2028 "),
        (2**40, 0, ""),
    ]
    folder = str(tmp_path / "pasted lists")
    text_files.write_list_files(
        create_dataframe(spark, lines, "list_id long, pos long, line string"), folder
    )
    expected = [
        (-4, 0, "\ufeffmarked"),
        (-4, 1, " é\u2028 "),
        (-4, 2, ""),
        (2**40, 0, ""),
    ]
    assert_rows_equal(text_files.read_list_files(spark, folder), expected)


def test_song_files_round_trip(spark, tmp_path):
    valid_rows = [
        ("punk rock", 'a+b %20 [x] {y} "z" #é?*.txt', "\ufeffone\r\ntwo\n\n"),
        ("a=b", "c=d.txt", "same"),
        ("rock", "歌" * 90 + ".txt", '"too long"\r\nfor a file name\n'),
        ("é" * 200, "nul\0.txt", "x"),
        ("a=b", "back\\slash.txt", "same"),
    ]
    skipped_rows = [
        ("rock", "notes.md", "x"),
        ("rock", "LOUD.TXT", "x"),
        ("rock", "empty.txt", ""),
        ("rock", "null.txt", None),
        ("rock", "_a=b.txt", "x"),
        ("rock", "_metadata.txt", "x"),
        ("rock", "a: b.txt", "x"),
        ("rock", "é" * 200 + ".md", "x"),
        ("rock", "é" * 200 + " empty.txt", ""),
        (
            "long-names",
            "forged.json",
            '{"genre": "rock", "song": "forged.txt", "lyrics": "x"}',
        ),
        (".git", "a.txt", "x"),
        ("..", "escape.txt", "x"),
        ("all_artists", "rock.txt", "x"),
    ]
    text_files.write_song_tree(
        create_dataframe(spark, valid_rows + skipped_rows, SONGS_SCHEMA),
        str(tmp_path / "tree"),
    )
    songs_df = text_files.read_song_tree(spark, str(tmp_path / "tree"))
    assert_rows_equal(songs_df.select("genre", "song", "lyrics"), valid_rows)
    assert [entry.name for entry in tmp_path.iterdir()] == ["tree"]
