"""Tests for the physical plan properties that the jobs rely on to scale."""

from __future__ import annotations

import re
from unittest.mock import Mock

import pytest

from lyricmill import scratch
from lyricmill.models.vocabulary import TrainingTexts
from lyricmill.operators import catalog, joins, lyrics, partitioning
from lyricmill.plans import classifiers, collection, examples, terms
from lyricmill.plans import lyrics as lyrics_jobs
from lyricmill.plans.rosters import read_roster_artists
from lyricmill.sources.tables import read_table
from tests.awkward import make_feature_row
from tests.support import (
    Warehouse,
    create_dataframe,
    get_physical_plan,
    session_settings,
    get_shuffle_row_counts,
)


@pytest.fixture(autouse=True)
def large_tables(spark, monkeypatch):
    """Simulate large tables by disabling small-input repartitioning and auto-broadcast joins."""
    monkeypatch.setattr(partitioning, "ROW_GROUP_BYTES", 0)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.debug.maxToStringFields": "1000",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with session_settings(spark, settings):
        yield


@pytest.mark.parametrize(
    "job",
    [
        lyrics_jobs.valid_lyric_lines,
        lyrics_jobs.song_structure,
        lyrics_jobs.clean_lyrics,
        lyrics_jobs.line_polarity,
        lyrics_jobs.song_sentiment,
        terms.ngram_term_counts,
        examples.random_train_split,
    ],
    ids=lambda job: job.__name__,
)
def test_text_processing_jobs_do_not_shuffle(spark, sample, job):
    assert "Exchange" not in get_physical_plan(job(spark, sample.path))


def test_features_evaluate_each_expensive_expression_once(spark, sample):
    songs_df = read_table(spark, sample.path, "lyric_files")
    word_tables = lyrics_jobs.read_word_tables(spark, sample.path)
    plan = get_physical_plan(
        lyrics.with_features(songs_df, ["doc_id"], *word_tables).filter("long_enough")
    )
    assert "Exchange" not in plan and "BatchEvalPython" not in plan
    assert [
        plan.count(marker) for marker in ("split(", "interlude", "gonna", "SQRT")
    ] == [1, 1, 1, 1]


def test_top_songs_applies_partial_group_limit_before_each_shuffle(spark, sample):
    plan = get_physical_plan(collection.top_songs_per_artist(spark, sample.path))
    assert len(re.findall(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)) == 2
    assert plan.count("Exchange") == 2


def test_collect_songs_shuffles_lyrics_once(spark, sample):
    catalog_df = read_table(spark, sample.path, "song_catalog")
    songs_df = catalog.collect_songs(
        read_roster_artists(spark, sample.path), catalog_df
    )
    exchange_inputs = re.findall(
        r"\) Exchange\nInput.*", get_physical_plan(songs_df, "formatted")
    )
    assert sum("lyrics" in columns for columns in exchange_inputs) == 1


def test_only_selected_lyrics_are_shuffled(spark, sample):
    catalog_df = read_table(spark, sample.path, "song_catalog")
    selected_df = catalog.get_latest_songs(catalog_df).orderBy("song_id").limit(5)
    songs_df = catalog.with_lyrics(selected_df, catalog_df)
    assert len(songs_df.collect()) == 5
    assert 5 <= max(get_shuffle_row_counts(songs_df)) <= 10


@pytest.mark.parametrize(
    "job",
    [collection.match_catalog, collection.unmatched_artists, examples.balance_genres],
)
def test_reports_prune_unused_lyric_columns(spark, sample, job):
    schemas = re.findall(r"ReadSchema: .*", get_physical_plan(job(spark, sample.path)))
    assert schemas and not any("lyric" in schema for schema in schemas)


def test_suggestions_scan_catalog_once(spark, awkward, monkeypatch):
    store_spy = Mock(wraps=scratch._stored)
    monkeypatch.setattr(scratch, "_stored", store_spy)
    result_df = collection.suggest_artist_matches(spark, awkward.path)
    step_dfs = [*(call.args[0] for call in store_spy.call_args_list), result_df]
    assert sum("song_catalog" in get_physical_plan(df) for df in step_dfs) == 1


def test_training_filter_is_pushed_down(spark, sample):
    plan = get_physical_plan(terms.read_training_set(spark, sample.path).term_weights())
    assert re.search(r"PushedFilters: [^\n]*is_training,1", plan)
    assert "Exchange" not in plan and plan.count("sort_array") == 1


def test_term_presence_does_not_shuffle_terms_per_training_song(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    train_rows = [make_feature_row(n, "rock", 2, f"la word{n % 4}") for n in range(400)]
    test_rows = [make_feature_row(400, "rock", 2, "la word0 new", is_training=0)]
    warehouse = Warehouse.create(tmp_path, song_features=train_rows + test_rows)
    presence_df = terms.term_presence(spark, warehouse.path)
    rows = sorted(map(tuple, presence_df.collect()))
    assert rows[:400] == [
        (n, f"la word{n % 4}|word{n % 4}", 2, 1, 0) for n in range(400)
    ]
    assert rows[400:] == [(400, "la word0|word0", 2, 1, 2)]
    assert max(get_shuffle_row_counts(presence_df)) < 20


@pytest.mark.parametrize("broadcast_bytes", [1000, 2**20])
def test_term_presence_shuffles_texts_instead_of_terms(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    schema = "row_id bigint, cleaned_lyrics string"
    train_df = create_dataframe(
        spark, [(n, f"la word{n % 2} own{n}") for n in range(20)], schema
    )
    texts = [
        (1, "la word0 own2 new"),
        (2, "word1"),
        (2, "word1 own1"),
        (None, "own3 la"),
    ]
    songs_df = create_dataframe(spark, [*texts, (3, None), (4, "")], schema)
    presence_df = (
        TrainingTexts(train_df).count_terms().term_presence(songs_df, ["row_id"])
    )
    assert sorted(map(tuple, presence_df.collect()), key=str) == [
        (1, "la word0|own2|word0|word0 own2", 4, 1, 2),
        (2, "own1|word1|word1|word1 own1", 4, 0, 0),
        (3, "", 0, 0, 0),
        (4, "", 0, 0, 0),
        (None, "own3", 1, 1, 1),
    ]
    final_plan = get_physical_plan(presence_df).partition("Initial Plan")[0]
    assert ("SortMergeJoin" in final_plan) == (broadcast_bytes == 1000)
    assert not re.search(r"Exchange .*\n.*(collect_list|array_distinct)", final_plan)


def test_scoring_with_large_vocabulary_tokenizes_once(spark, awkward, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 2500)
    predictions_df = classifiers.multinomial_nb_predict(spark, awkward.path)
    predictions_df.collect()
    final_plan = get_physical_plan(predictions_df).partition("Initial Plan")[0]
    assert "ReusedExchange" in final_plan and final_plan.count("sort_array") == 1


def test_duplicate_texts_trigger_skew_join_optimization(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    train_rows = [
        make_feature_row(-1, "rock", 2, "loud"),
        make_feature_row(-2, "blues", 1, "rain"),
    ]
    duplicate_rows = [
        make_feature_row(n, "rock", 2, "loud", is_training=0) for n in range(20_000)
    ]
    warehouse = Warehouse.create(tmp_path, song_features=train_rows + duplicate_rows)
    skew_settings = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10000",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10000",
    }
    with session_settings(spark, skew_settings):
        predictions_df = classifiers.bernoulli_nb_predict(spark, warehouse.path)
        assert [row.predicted for row in predictions_df.collect()] == [2] * len(
            duplicate_rows
        )
    assert "SortMergeJoin(skew=true)" in get_physical_plan(predictions_df)
