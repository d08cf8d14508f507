"""Tests for importing directories of raw files into the input tables used by downstream jobs."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from lyricmill.plans import collection, imports, lyrics, rosters, rosters_sql
from tests.support import (
    assert_rows_equal,
    get_current_version_dir,
    collect_sorted_tuples,
)


def write_files(root, files: dict[str, str]) -> str:
    for name, text in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(text.encode())
    return str(root)


def test_import_pasted_lists(spark, tmp_path):
    files = {
        "numbered/rap.txt": "01 - Kay-Z,02 - Zed",
        "alternating/rock.txt": "1\nNova\n2\n",
    }
    imports.import_pasted_lists(
        spark, write_files(tmp_path / "pasted", files), str(tmp_path)
    )
    expected = [
        (0, 1, 0, "rock", "Nova"),
        (1, 0, 0, "rap", "Kay-Z"),
        (1, 0, 1, "rap", "Zed"),
    ]
    assert_rows_equal(rosters.clean_pasted_lists(spark, str(tmp_path)), expected)


def test_import_roster_files_rejects_existing_table(spark, tmp_path):
    files = {"b/trap.txt": "Zed", "a/trap.txt": "Nova, É", "notes.md": "ignored"}
    source_dir = write_files(tmp_path / "lists", files)
    imports.import_roster_files(spark, source_dir, str(tmp_path))
    with pytest.raises(AnalysisException, match="already exists"):
        imports.import_roster_files(spark, source_dir, str(tmp_path))
    expected = [
        (0, 0, "trap", 0, "Nova"),
        (0, 1, "trap", 1, " É"),
        (1, 0, "trap", 2, "Zed"),
    ]
    assert_rows_equal(rosters.read_rosters(spark, str(tmp_path)), expected)


def test_import_lyric_files(spark, tmp_path):
    files = {
        "rock/b.txt": "\na\nb\nc",
        "blues/z.txt": "[Intro]\nrain",
        "all_artists/rock.txt": "x",
    }
    imports.import_lyric_files(
        spark, write_files(tmp_path / "songs", files), str(tmp_path)
    )
    expected = [(0, 1, 0, "rain"), (1, 4, 1, " a b c")]
    assert_rows_equal(lyrics.song_structure(spark, str(tmp_path)), expected)


def test_import_feature_csv(spark, tmp_path):
    # The third line is deliberately truncated.
    lines = [
        "genre,song,group,a,b,c,d,e,f,g,h,isTraining",
        'rock,a.txt,2.0,"Oh, ""la""",oh la,2,0,0,100,0,0,1',
        'rock,b.txt,2,"Oh',
    ]
    source_dir = write_files(tmp_path / "csv", {"songs.csv": "\r\n".join(lines)})
    df = imports.import_feature_csv(spark, source_dir, str(tmp_path))
    assert_rows_equal(
        df, [(1, "rock", "a.txt", 2, 'Oh, "la"', "oh la", 2, 0, 0, 100, 0, 0, 1)]
    )


def test_exported_rosters_can_be_reimported(spark, sample, tmp_path):
    rosters.export_rosters(spark, sample.path, str(tmp_path))
    export_dir = get_current_version_dir(spark, tmp_path / "roster_export")
    imports.import_roster_files(spark, str(export_dir), str(tmp_path))
    entries_df = rosters.read_rosters(spark, str(tmp_path)).select("genre", "artist")
    sample.assert_matches(
        entries_df, f"SELECT genre, artist FROM ({rosters_sql.CURATED_NAMES})"
    )


def test_stored_corpus_is_imported_as_lyric_files(spark, awkward, tmp_path):
    with pytest.raises(FileNotFoundError):
        imports.import_stored_corpus(spark, str(tmp_path), str(tmp_path))
    corpus_df = collection.build_corpus(spark, awkward.path, str(tmp_path))
    files_df = imports.import_stored_corpus(spark, str(tmp_path), str(tmp_path))
    songs = sorted(collect_sorted_tuples(corpus_df.select("genre", "song", "lyrics")))
    assert_rows_equal(
        files_df.drop("saved_at"),
        [(doc_id, *song) for doc_id, song in enumerate(songs)],
    )
