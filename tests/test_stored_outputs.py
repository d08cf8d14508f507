"""Tests for the outputs that batch jobs persist, including after interruptions and reruns."""

from __future__ import annotations

from collections import Counter
from urllib.parse import unquote

import pytest

from lyricmill.operators import lyrics
from lyricmill.plans import (
    collection,
    collection_sql,
    features,
    features_sql,
    rosters,
    rosters_sql,
)
from lyricmill.sources.outputs import Output
from lyricmill.sources.stored_tables import get_corpus_table
from tests.support import (
    Warehouse,
    assert_rows_equal,
    at,
    get_current_version_dir,
    read_parquet_output,
    stopping_at,
    collect_sorted_tuples,
)


def read_text_by_genre(folder) -> dict[str, str]:
    texts = {}
    for file in sorted(folder.glob("genre=*/*.txt")):
        genre = unquote(file.parent.name.removeprefix("genre="))
        texts[genre] = texts.get(genre, "") + file.read_bytes().decode()
    return texts


@pytest.fixture
def computed(monkeypatch) -> list[str]:
    """Record the names of the songs whose features are computed."""
    song_names = []
    original_with_features = lyrics.with_features

    def spy_with_features(songs_df, *args):
        song_names.extend(
            song for (song,) in collect_sorted_tuples(songs_df.select("song"))
        )
        return original_with_features(songs_df, *args)

    monkeypatch.setattr(lyrics, "with_features", spy_with_features)
    return song_names


def test_pasted_lists(spark, awkward, tmp_path):
    names = collect_sorted_tuples(
        rosters.clean_pasted_lists(spark, awkward.path, str(tmp_path))
    )
    written = read_text_by_genre(
        get_current_version_dir(spark, tmp_path / "pasted_names")
    )["r&b/soul"]
    assert sorted(written.split("\n")[:-1]) == sorted(
        row[4] for row in names if row[3] == "r&b/soul"
    )
    unknown_layouts = read_parquet_output(spark, tmp_path / "unknown_layouts")
    assert set(unknown_layouts["layout"].to_pylist()) == {"table", None}
    counts_sql = f"SELECT * EXCLUDE (names) FROM ({rosters_sql.PASTED_LIST_SUMMARY})"
    assert_rows_equal(
        read_parquet_output(spark, tmp_path / "pasted_name_counts"),
        collect_sorted_tuples(awkward.query(counts_sql)),
    )


def test_rerun_overwrites_rosters(spark, awkward, tmp_path):
    files = [(1, "rap.txt", "Zed,Kay-Z,kayz"), (2, "trap.txt", "Zed")]
    updated_warehouse = Warehouse.create(tmp_path / "later", roster_files=files)
    for warehouse in (awkward, updated_warehouse):
        rosters.curate_rosters(spark, warehouse.path, str(tmp_path))
    written = read_text_by_genre(get_current_version_dir(spark, tmp_path / "rosters"))
    assert written == {"rap": "kayz,zed\n", "trap": "zed\n"}
    report = read_parquet_output(spark, tmp_path / "roster_duplicates")
    assert_rows_equal(report, [("rap", 1, 3, 2, 1), ("trap", 1, 1, 1, 0)])


def test_multipart_roster_preserves_all_names(spark, tmp_path):
    names = [f"n{number:06}" for number in range(250_001)]
    warehouse = Warehouse.create(
        tmp_path / "in", roster_files=[(1, "a=b%.txt", ",".join(names))]
    )
    rosters.curate_rosters(spark, warehouse.path, str(tmp_path))
    folder = get_current_version_dir(spark, tmp_path / "rosters")
    assert len(list(folder.glob("genre=*/*.txt"))) == 3
    assert read_text_by_genre(folder)["a=b%"].removesuffix("\n").split(",") == names


def test_song_tree_export_accounts_for_every_row(spark, tmp_path):
    files = [
        (1, "rock", "a.txt", "old", at(0)),
        (2, "rock", "a.txt", "newer", at(1)),
        (3, "rock", "a.txt", None, at(2)),
        (4, "rock", "b/c.txt", "x", at(0)),
        (5, "rock", "歌" * 90 + ".txt", "la", at(0)),
    ]
    warehouse = Warehouse.create(tmp_path / "in", lyric_files=files)
    report_df = collection.export_corpus_tree(spark, warehouse.path, str(tmp_path))
    assert_rows_equal(report_df, [("rock", 2, 7, 3)])
    skipped = read_parquet_output(spark, tmp_path / "skipped_songs").select(
        ["doc_id", "reason"]
    )
    assert_rows_equal(
        skipped, [(1, "superseded"), (3, "no_lyrics"), (4, "unsafe_name")]
    )
    assert (
        get_current_version_dir(spark, tmp_path / "song_files") / "rock/a.txt"
    ).read_text() == "newer"


@pytest.fixture
def two_days(tmp_path) -> list[Warehouse]:
    """Build inputs for two refreshes. Each song repeats one word to reach the required length."""

    def create_warehouse(
        name: str, file_words: dict[str, str], lookup_words: dict[str, str]
    ) -> Warehouse:
        file_rows = [
            (ord(song), "rock", f"{song}.txt", f"{word} " * 100, at(0))
            for song, word in file_words.items()
        ]
        songs = [
            {"heading": f'"{s}" by X:', "lyrics": f"{w} " * 100}
            for s, w in lookup_words.items()
        ]
        lookup_rows = [(1, "rock", "X", songs, at(1))]
        return Warehouse.create(
            tmp_path / name, lyric_files=file_rows, artist_lookups=lookup_rows
        )

    first_day_files = {
        "A": "same",
        "B": "draft",
        "C": "filed",
        "G": "gone",
        "S": "shrinks",
    }
    second_day_files = {
        "A": "same",
        "B": "edited",
        "C": "filed",
        "D": "fetched",
        "E": "added",
        "S": "x",
    }
    return [
        create_warehouse(
            "first",
            first_day_files,
            {"C": "answer", "D": "fetched", "H": "once", "K": "again"},
        ),
        create_warehouse("second", second_day_files, {"F": "fresh", "K": "again"}),
    ]


def test_incremental_corpus_refresh_matches_full_run(spark, two_days, tmp_path):
    for warehouse in two_days:
        refreshed_df = collection.refresh_corpus(spark, warehouse.path, str(tmp_path))
        warehouse.assert_matches(refreshed_df, collection_sql.REFRESHED_CORPUS)
    stored_songs = collect_sorted_tuples(
        get_corpus_table(Output(spark, str(tmp_path))).read().select("song")
    )
    assert "".join(song[0] for (song,) in stored_songs) == "ABCDEFGHKS"


def test_incremental_feature_refresh_computes_only_changed_songs(
    spark, two_days, tmp_path, computed
):
    for warehouse in two_days:
        computed.clear()
        refreshed_df = features.refresh_song_features(
            spark, warehouse.path, str(tmp_path)
        )
        warehouse.assert_matches(refreshed_df, features_sql.REFRESHED_FEATURES)
    assert sorted(computed) == [f"{song}.txt" for song in "BCEFS"]


def test_interrupted_rescreen_recovers_without_data_loss(spark, awkward, tmp_path):
    def rescreen():
        options = {"non_song_terms": ["ONG 5"]}
        return collection.rescreen_corpus(spark, awkward.path, str(tmp_path), **options)

    def read_corpus():
        return get_corpus_table(Output(spark, str(tmp_path))).read().select(columns)

    columns = ["genre", "song", "song_id", "artist", "lyrics"]
    with stopping_at("corpus", after=1):
        rescreen()
    awkward.assert_matches(read_corpus(), collection_sql.COLLECTED_CORPUS)
    expected = collect_sorted_tuples(
        collection.build_corpus(spark, awkward.path, non_song_terms=["ong 5"])
    )
    assert_rows_equal(
        rescreen().filter("action != 'removed'").select(columns), expected
    )
    assert_rows_equal(read_corpus(), expected)
    changes = collect_sorted_tuples(
        read_parquet_output(spark, tmp_path / "corpus_changes").select(
            ["song", "action"]
        )
    )
    # The song promoted in the ranking shares a title with an earlier song, so it replaces it.
    assert set(changes) == {("Song 5.txt", "removed"), ("Song 3.txt", "replaced")}


def test_build_corpus_preserves_songs_stored_under_other_titles(
    spark, awkward, tmp_path
):
    def collect_lyrics_by_key(df) -> dict:
        return {
            row[:2]: row[2]
            for row in collect_sorted_tuples(df.select(["genre", "song", "lyrics"]))
        }

    saved_lyrics = collect_lyrics_by_key(
        collection.save_lookup_songs(spark, awkward.path, str(tmp_path))
    )
    with stopping_at("corpus"):
        collection.build_corpus(spark, awkward.path, str(tmp_path))
    corpus = get_corpus_table(Output(spark, str(tmp_path)))
    assert collect_lyrics_by_key(corpus.read()) == saved_lyrics

    collected_df = collection.build_corpus(spark, awkward.path, str(tmp_path))
    awkward.assert_matches(collected_df, collection_sql.COLLECTED_CORPUS)
    assert collect_lyrics_by_key(corpus.read()) == saved_lyrics | collect_lyrics_by_key(
        collected_df
    )
    unmatched = awkward.query(collection_sql.UNMATCHED_ARTISTS)
    assert_rows_equal(
        read_parquet_output(spark, tmp_path / "unmatched_artists"),
        collect_sorted_tuples(unmatched),
    )
    failed_ids = awkward.query(
        "SELECT DISTINCT lookup_id FROM artist_lookups WHERE songs IS NULL"
    )
    assert_rows_equal(
        read_parquet_output(spark, tmp_path / "failed_lookups").select(["lookup_id"]),
        collect_sorted_tuples(failed_ids),
    )
    reasons = read_parquet_output(spark, tmp_path / "unsaved_songs")[
        "status"
    ].to_pylist()
    assert Counter(reasons) == {"no_title": 6, "no_lyrics": 1}


def test_interrupted_refresh_recovers_without_data_loss(spark, awkward, tmp_path):
    with stopping_at("corpus", after=1):
        collection.refresh_corpus(spark, awkward.path, str(tmp_path))
    stored_df = (
        get_corpus_table(Output(spark, str(tmp_path))).read().select("doc_id", "lyrics")
    )
    awkward.assert_matches(stored_df, "SELECT doc_id, lyrics FROM lyric_files")
    for _ in range(2):
        refreshed_df = collection.refresh_corpus(spark, awkward.path, str(tmp_path))
        awkward.assert_matches(refreshed_df, collection_sql.REFRESHED_CORPUS)


def test_merge_pasted_names_is_idempotent(spark, awkward, tmp_path):
    for _ in range(2):
        merged_df = rosters.merge_pasted_names(spark, awkward.path, str(tmp_path))
    awkward.assert_matches(merged_df, rosters_sql.MERGED_NAMES)
    assert not list(
        get_current_version_dir(spark, tmp_path / "merged_rosters").rglob("*.parquet")
    )


def test_feature_refresh_computes_only_incoming_songs(
    spark, awkward, tmp_path, computed
):
    with stopping_at("current_features", after=1):
        features.refresh_song_features(spark, awkward.path, str(tmp_path))
    computed.clear()
    refreshed_df = features.refresh_song_features(spark, awkward.path, str(tmp_path))
    awkward.assert_matches(refreshed_df, features_sql.REFRESHED_FEATURES)
    assert set(computed) == {"Home.txt", "Long.txt", "Loose.txt", " a/b: c .txt"}


def test_malformed_csv_lines_are_quarantined_with_raw_text(spark, awkward, tmp_path):
    features.load_feature_csv(spark, awkward.path, str(tmp_path))
    parsed_sql = (
        f"({features_sql.PARSED_CSV_LINES}) JOIN feature_csv_lines USING (line_id)"
    )
    malformed_sql = f"SELECT line_id, line, status FROM {parsed_sql} WHERE status NOT IN ('ok', 'header')"
    valid_sql = f"SELECT * EXCLUDE (status, line) FROM {parsed_sql} WHERE status = 'ok'"
    assert_rows_equal(
        read_parquet_output(spark, tmp_path / "quarantined_lines"),
        collect_sorted_tuples(awkward.query(malformed_sql)),
    )
    assert_rows_equal(
        read_parquet_output(spark, tmp_path / "loaded_features"),
        collect_sorted_tuples(awkward.query(valid_sql)),
    )


def test_valid_and_quarantined_rows_reconcile_with_input(spark, sample, tmp_path):
    violations = collect_sorted_tuples(
        features.validate_feature_table(spark, sample.path, str(tmp_path))
    )
    valid_rows = collect_sorted_tuples(
        read_parquet_output(spark, tmp_path / "sound_features")
    )
    quarantined_rows = [
        row[:-1]
        for row in collect_sorted_tuples(
            read_parquet_output(spark, tmp_path / "quarantined_features")
        )
    ]
    assert_rows_equal(sample.query("FROM song_features"), valid_rows + quarantined_rows)
    assert {row[0] for row in quarantined_rows} == {row_id for row_id, _ in violations}
    counts = Counter(rule for _, rule in violations)
    assert_rows_equal(
        read_parquet_output(spark, tmp_path / "broken_rule_counts"), counts.items()
    )
