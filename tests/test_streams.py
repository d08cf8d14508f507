"""Tests that streams converge to the batch result despite out-of-order input and interruptions."""

from __future__ import annotations

import random

import pytest

from lyricmill.streaming import collection, monitoring, results_sql, songs
from tests import awkward as awkward_rows
from tests.support import (
    Warehouse,
    assert_rows_equal,
    at,
    session_settings,
    stopping_at,
)
from tests.test_stated_results import REFERENCE_SQL_BY_JOB

# Each entry is (job, source table, output at which the run is interrupted).
STREAMING_JOBS = [
    (collection.stream_roster_names, "roster_files", "roster_names"),
    (collection.stream_top_songs, "song_catalog", "song_states"),
    (collection.stream_corpus_upsert, "artist_lookups", "corpus"),
    (songs.stream_song_features, "lyric_files", "feature_log"),
    (songs.stream_genre_predictions, "lyric_files", "genre_predictions"),
    (monitoring.stream_bayes_counts, "song_features", "term_counts"),
    (monitoring.stream_daily_accuracy, "prediction_log", "daily_counts"),
]


@pytest.mark.parametrize(
    "job, source, stored",
    STREAMING_JOBS,
    ids=[job.__name__ for job, *_ in STREAMING_JOBS],
)
def test_out_of_order_input_with_failures_before_and_after_commit(
    spark, tmp_path, job, source, stored
):
    tables = awkward_rows.build_edge_case_tables()
    rows = random.Random(4).sample(tables[source], len(tables[source]))
    warehouse = Warehouse.create(tmp_path / "in", **tables | {source: rows[0::3]})
    output = str(tmp_path / "out")
    job(spark, warehouse.path, output)

    warehouse.add(source, rows[1::3])
    with stopping_at(stored):
        job(spark, warehouse.path, output)
    with stopping_at(stored, published=True):
        job(spark, warehouse.path, output)

    warehouse.add(source, rows[2::3])
    warehouse.assert_matches(
        job(spark, warehouse.path, output), REFERENCE_SQL_BY_JOB[job]
    )


def test_next_song_is_promoted_when_update_evicts_top_song(spark, tmp_path):
    def make_catalog_row(
        song_id: int, artist: str, popularity: int, hour: int, title: str = "Song"
    ) -> tuple:
        return song_id, artist, title, popularity, "words", at(hour)

    initial_rows = [
        make_catalog_row(song_id, "Nova", 10 - song_id, 1) for song_id in range(1, 6)
    ]
    warehouse = Warehouse.create(
        tmp_path / "in", song_catalog=[*initial_rows, make_catalog_row(6, "Zed", 1, 1)]
    )
    output = str(tmp_path / "out")
    ranking_df = collection.stream_top_songs(spark, warehouse.path, output, limit=2)
    assert_rows_equal(
        ranking_df, [("nova", 1, 1, 9), ("nova", 2, 2, 8), ("zed", 1, 6, 1)]
    )

    demoted = make_catalog_row(1, "Nova", 0, 2)
    reassigned = make_catalog_row(2, "Owls", 8, 2)
    excluded = make_catalog_row(6, "Zed", 1, 2, "Song (Live)")
    stale = make_catalog_row(5, "Nova", 99, 0)
    warehouse.add("song_catalog", [demoted, reassigned, excluded, stale])
    ranking_df = collection.stream_top_songs(spark, warehouse.path, output, limit=2)
    assert_rows_equal(
        ranking_df, [("nova", 1, 3, 7), ("nova", 2, 4, 6), ("owls", 1, 2, 8)]
    )


def test_daily_accuracy_uses_utc_regardless_of_session_time_zone(spark, awkward):
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        accuracy_df = monitoring.stream_daily_accuracy(spark, awkward.path)
        awkward.assert_matches(accuracy_df, results_sql.DAILY_ACCURACY)
