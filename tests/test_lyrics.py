"""Lemmatization and sentiment tests using known examples and lexicons too large to broadcast."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lyricmill.functions.terms import term_counts
from lyricmill.operators import joins, lyrics
from lyricmill.operators.lexicons import expand_noun_forms
from lyricmill.plans import lyrics as lyrics_jobs
from lyricmill.plans import lyrics_sql
from lyricmill.sources.tables import read_table
from tests.support import (
    assert_rows_equal,
    create_dataframe,
    get_physical_plan,
    collect_sorted_tuples,
)


def test_noun_forms_map_to_lemmas(spark, awkward):
    lemmas = dict(
        collect_sorted_tuples(
            expand_noun_forms(read_table(spark, awkward.path, "noun_lexicon"))
        )
    )
    expected = {
        "songs": "song",
        "cities": "city",
        "feet": "foot",
        "leaves": "leaf",
        "axes": "axis",
        "bases": "base",
        "men": "men",
        "women": "woman",
        "glasses": "glass",
    }
    assert {word: lemmas[word] for word in expected} == expected
    assert "songses" not in lemmas


def test_line_scores_match_known_values(spark, awkward):
    expected = {
        "we love this": (0.6124, "positive"),
        "we hate this": (-0.6124, "negative"),
        "do not love": (-0.4973, "neutral"),
        "we very love": (0.6478, "positive"),
        "we LOVE this": (0.694, "positive"),
        "WE LOVE THIS": (0.6124, "positive"),
        "we love this!": (0.6476, "positive"),
        "love but hate": (-0.6124, "negative"),
        "love and hate!!!": (0.0, "neutral"),
        "love  you": (0.6124, "positive"),
    }
    lines_df = create_dataframe(
        spark, [(line,) for line in [*expected, "love you"]], "line string"
    )
    scored_df = lyrics.score_lines(
        lines_df, ["line"], lyrics_jobs.read_polarities(spark, awkward.path)
    )
    assert_rows_equal(scored_df, [(line, *score) for line, score in expected.items()])


def test_sentiment_profile(spark):
    songs = [(1, [0.5, 0.4, 0.0, -0.5]), (2, []), (3, [0.1, 0.2, -0.3])]
    profiles_df = lyrics.with_sentiment_profile(
        create_dataframe(spark, songs, "id int, compounds array<double>")
    )
    actual = collect_sorted_tuples(profiles_df.select("id", *lyrics.SENTIMENT_COLUMNS))
    assert actual == [(1, 25, 50, 25, 10), (2, 0, 0, 0, 0), (3, 0, 100, 0, 0)]


@pytest.mark.parametrize(
    "job, sql",
    [
        (lyrics_jobs.clean_lyrics, lyrics_sql.CLEANED_LYRICS),
        (lyrics_jobs.line_polarity, lyrics_sql.LINE_POLARITY),
        (lyrics_jobs.song_sentiment, lyrics_sql.SONG_SENTIMENT),
    ],
    ids=["lemmas", "lines", "songs"],
)
def test_lexicons_too_large_to_broadcast_are_joined(
    spark, awkward, monkeypatch, job, sql
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 3)
    result_df = job(spark, awkward.path)
    assert "ArrowEvalPython" not in get_physical_plan(result_df)
    awkward.assert_matches(result_df, sql)


@pytest.mark.parametrize(
    "piece", ["WE LOVE IT ", "not very love, ", "𠮷星", "-", "!", " ", "\n", "a."]
)
def test_long_text_is_processed_in_linear_time_without_truncation(
    spark, awkward, piece
):
    text = piece * 200_000 + " but we hate cities"
    word_tables = lyrics_jobs.read_word_tables(spark, awkward.path)
    songs_df = create_dataframe(spark, [(1, text)], "id int, lyrics string")
    features_df = lyrics.with_features(songs_df, ["id"], *word_tables)
    has_last_bigram = F.array_contains(
        term_counts(F.col("cleaned_lyrics"))["term"], "hate city"
    )
    assert collect_sorted_tuples(
        features_df.select(has_last_bigram, "scored_lines")
    ) == [(True, 1)]
