"""Compare cross-validation that shares passes across folds with fitting each fold independently."""

from __future__ import annotations

import pytest

from lyricmill.operators import joins
from lyricmill.plans import classifiers
from tests.awkward import make_feature_row
from tests.dense_models import cross_validate
from tests.support import Warehouse

TUNING_JOBS = [
    classifiers.tune_bernoulli_alpha,
    classifiers.tune_multinomial_grid,
    classifiers.tune_huber_penalty,
]


@pytest.fixture(params=["small sample", "awkward"])
def warehouse(request, data_root, awkward, monkeypatch):
    """Return the small sample or the edge-case warehouse.

    The edge-case data has a single-song class and terms that only some folds drop.
    """
    if request.param == "small sample":
        return Warehouse(data_root / "sf0.001")
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 60_000)
    return awkward


def collect_ranked_rows(result_df) -> list[dict]:
    rows = result_df.toArrow().sort_by(result_df.columns[0]).to_pylist()
    best_accuracy = max(row["mean_accuracy"] for row in rows)
    best_row = next(
        row for row in rows if row["mean_accuracy"] >= best_accuracy - 1e-12
    )
    assert [row["is_best"] for row in rows] == [row is best_row for row in rows]
    return rows


def test_bernoulli_smoothing(spark, warehouse):
    rows = collect_ranked_rows(classifiers.tune_bernoulli_alpha(spark, warehouse.path))
    features = warehouse.records("song_features")
    assert [row["step"] for row in rows] == list(range(8))
    assert (rows[0]["alpha"], rows[7]["alpha"]) == pytest.approx((0.0001, 0.1))
    for row in rows:
        expected = cross_validate(features, "bernoulli", row["alpha"])
        assert row["mean_accuracy"] == pytest.approx(expected)


def test_multinomial_grid(spark, warehouse):
    rows = collect_ranked_rows(classifiers.tune_multinomial_grid(spark, warehouse.path))
    features = warehouse.records("song_features")
    grid = [(row["max_words"], row["max_df_percent"], row["alpha"]) for row in rows]
    assert grid == sorted(set(grid)) and len(grid) == 12
    for row, (max_words, max_df_percent, alpha) in zip(rows, grid):
        settings = {"max_words": max_words, "max_df": max_df_percent / 100}
        expected = cross_validate(features, "multinomial", alpha, **settings)
        assert row["mean_accuracy"] == pytest.approx(expected)


def test_linear_penalty(spark, warehouse):
    rows = collect_ranked_rows(classifiers.tune_huber_penalty(spark, warehouse.path))
    features = warehouse.records("song_features")
    assert [row["alpha"] for row in rows] == [0.0001, 0.001, 0.01]
    for row in rows:
        expected = cross_validate(features, "linear", row["alpha"])
        assert row["mean_accuracy"] == pytest.approx(expected, abs=0.05)


@pytest.mark.parametrize("job", TUNING_JOBS, ids=lambda job: job.__name__)
def test_empty_input_has_no_best_candidate(spark, empty, job):
    rows = job(spark, empty.path).collect()
    assert rows and all(row.mean_accuracy is None and not row.is_best for row in rows)


@pytest.mark.parametrize("job", TUNING_JOBS, ids=lambda job: job.__name__)
def test_fold_without_training_data_has_zero_accuracy(spark, tmp_path, job):
    songs = [
        make_feature_row(1, "rock", 2, "loud guitar"),
        make_feature_row(2, "blues", 1, "blue guitar"),
    ]
    rows = collect_ranked_rows(
        job(spark, Warehouse.create(tmp_path, song_features=songs).path)
    )
    assert {row["mean_accuracy"] for row in rows} == {0.0}
