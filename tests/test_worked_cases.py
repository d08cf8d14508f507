"""Test report jobs on synthetic tables small enough to compute the expected results by hand."""

from __future__ import annotations

import math

import pytest

from lyricmill.plans import (
    classifiers,
    collection,
    evaluation,
    examples,
    lyrics,
    rosters,
)
from tests.awkward import GROUPS, make_feature_row
from tests.support import Warehouse, assert_rows_equal, at

RAIN_LYRICS = "rain " * 100
HAPPY_LYRICS = "so much love"

# Each group has a single one-word training song. With smoothing parameter a, a term's probability
# is (1 + a) / (1 + 2a) in its own group and a / (1 + 2a) in the other.
CLASS_TERM_LOG_PROB = math.log(1.02864 / 1.05728)
TERM_LOG_ODDS = math.log(1.02864 / 0.02864)
# Compound score of a line whose valences sum to 3, rounded to four decimals and scaled by 100.
HAPPY_SCORE = 100 * round(3 / math.sqrt(9 + 15), 4)

PREDICTIONS_BY_MODEL = {
    "linear": [1, 1, 2],
    "multinomial": [1, 2, 1],
    "bernoulli": [2, 2, 1],
}
TRUE_LABELS = [1, 2, 2]

INPUT_TABLES = {
    "genre_groups": GROUPS,
    "roster_files": [
        (1, "rock.txt", "Ana,Bo,Cy"),
        (2, "blues.txt", "ana"),
        (3, "rnb.txt", "ANA"),
    ],
    "song_catalog": [
        (1, "Ana", "Home", 9, HAPPY_LYRICS, at(0)),
        (2, "Ana", "Home (Live)", 8, HAPPY_LYRICS, at(0)),
        (3, "Bo", "Home", 7, RAIN_LYRICS, at(0)),
    ],
    "artist_lookups": [
        (1, "rock", "Ana", [], at(0)),
        (2, "rock", "Bo", None, at(2)),
        (3, "rock", "bo", None, at(1)),
    ],
    "lyric_files": [(1, "rock", "a.txt", "The songs love the rain", at(0))],
    "stop_words": [("the",)],
    "noun_lexicon": [("song", None)],
    "sentiment_lexicon": [("love", "valence", 3.0)],
    "song_features": [
        make_feature_row(1, "blues", 1, "rain"),
        make_feature_row(2, "rock", 2, "loud"),
        make_feature_row(3, "rock", 2, "loud 7", is_training=0),
        make_feature_row(4, "rock", 2, "rain é", is_training=0),
    ],
    "prediction_log": [
        (song_id, 1, model, TRUE_LABELS[song_id], predicted, at(0))
        for model, predictions in PREDICTIONS_BY_MODEL.items()
        for song_id, predicted in enumerate(predictions)
    ],
}

EXPECTED_ROWS_BY_JOB = {
    rosters.cross_genre_artists: [("ana", 3, "blues,rnb,rock", 2)],
    collection.overwritten_songs: [("rock", 1, "Home", 3, False)],
    collection.collection_funnel: [
        ("rock", 3, 2, 3, 2, 2, 1),
        ("blues", 1, 1, 2, 1, 1, 1),
        ("rnb", 1, 1, 2, 1, 1, 1),
    ],
    collection.pending_lookups: [
        ("rock", "bo", 2, 2),
        ("rock", "cy", 0, None),
        ("blues", "ana", 0, None),
        ("rnb", "ana", 0, None),
    ],
    lyrics.lexicon_coverage: [("rock", 5, 4, 2, 1, 1)],
    lyrics.artist_sentiment: [
        ("ana", 1, 1, 1, 0, HAPPY_SCORE),
        ("bo", 1, 1, 0, 0, 0.0),
    ],
    examples.training_funnel: [("blues", 1, 1, 1, 4, 4), ("rock", 3, 2, 1, 10, 8)],
    classifiers.top_terms_per_group: [
        (1, 1, "rain", TERM_LOG_ODDS),
        (2, 1, "loud", TERM_LOG_ODDS),
    ],
    classifiers.predict_subgenre: [
        (3, "rock", "rock", "blues"),
        (4, "rock", "blues", "rock"),
    ],
    classifiers.holdout_confusion_matrix: [(1, 1, 0), (1, 2, 0), (2, 1, 1), (2, 2, 1)],
    classifiers.classify_catalog_songs: [(3, "Bo", 1, CLASS_TERM_LOG_PROB)],
    classifiers.audit_rosters: [("bo", 1, 1, 1, 1, 0, "contradicted")],
    # The majority vote predicts 1, 2, 1, which is correct for the first two songs.
    evaluation.ensemble_gain: [
        (1, "linear", 3, 2 / 3, 2 / 3, 1, 1),
        (1, "multinomial", 3, 2 / 3, 2 / 3, 0, 0),
        (1, "bernoulli", 3, 1 / 3, 2 / 3, 1, 0),
    ],
}


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    return Warehouse.create(tmp_path_factory.mktemp("worked"), **INPUT_TABLES).path


@pytest.mark.parametrize("job", EXPECTED_ROWS_BY_JOB, ids=lambda job: job.__name__)
def test_report_returns_expected_rows(spark, tables, job):
    assert_rows_equal(job(spark, tables), EXPECTED_ROWS_BY_JOB[job])


def test_confusion_matrix_for_single_model(spark, tables):
    matrix = evaluation.confusion_matrix(spark, tables).filter("model = 'linear'")
    assert_rows_equal(
        matrix.drop("run_id", "model"), [(1, 1, 1), (1, 2, 0), (2, 1, 1), (2, 2, 1)]
    )


def test_classification_report_for_single_model(spark, tables):
    report = evaluation.classification_report(spark, tables).filter("model = 'linear'")
    expected = [
        ("1", "Blues", 0.5, 1.0, 2 / 3, 1),
        ("2", "Rock", 1.0, 0.5, 2 / 3, 2),
        ("macro", None, 0.75, 0.75, 2 / 3, 3),
        ("weighted", None, 2.5 / 3, 2 / 3, 2 / 3, 3),
        ("accuracy", None, 2 / 3, 2 / 3, 2 / 3, 3),
    ]
    assert_rows_equal(report.drop("run_id", "model"), expected)
