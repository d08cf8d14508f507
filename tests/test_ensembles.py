"""Tests for ensemble tuning, persistence and inference against dense reference models."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from lyricmill import cli
from lyricmill.models.classifier import Classifiers
from lyricmill.plans import classifiers, ensembles, examples, examples_sql, experiments
from lyricmill.sources.outputs import Output
from tests.awkward import GROUPS, make_feature_row
from tests.dense_models import cross_validate, fit_dense_models, get_training_records
from tests.support import (
    Warehouse,
    assert_rows_equal,
    read_parquet_output,
    stopping_at,
    collect_sorted_tuples,
)

EXAMPLES_WITH_SPLIT_SQL = f"""
SELECT balanced.*, is_training
FROM ({examples_sql.BALANCED_EXAMPLES}) balanced JOIN song_features USING (row_id)
"""
WORDS = {
    ("blues", 1): "rain train delta sorrow",
    ("rock", 2): "loud guitar steel thunder",
    ("indie", 4): "pale window bicycle postcard",
}


def build_csv_line(genre: str, text: str) -> str:
    return f"{genre},a.txt,9,la,{text},4,1,25.0,50.0,25.0,0.0,1"


@pytest.fixture(scope="module")
def songs(tmp_path_factory) -> Warehouse:
    """Create synthetic songs with genre-biased vocabulary, holding out every fourth for testing."""
    rng, rows = random.Random(4), []
    shared_words = " ".join(WORDS.values()).split() + [
        f"word{letter}" for letter in "abcdefghijkl"
    ]
    for row_id in range(63):
        (genre, group), genre_words = list(WORDS.items())[
            row_id % 3 if row_id < 60 else 0
        ]
        verse = " ".join(
            rng.choices(genre_words.split(), k=2) + rng.choices(shared_words, k=6)
        )
        text = f"{verse} 42 " * 20
        rows.append(
            make_feature_row(
                row_id, genre, group, text, is_training=int(row_id % 4 > 0)
            )
        )
    lines = [
        build_csv_line("rock", "loud gui7tar steel thunder"),
        build_csv_line(
            "", "rain train delta sorrow".ljust(3000) + "loud guitar steel " * 99
        ),
        build_csv_line("indie", "loud"),
        build_csv_line("rock", "café"),
        build_csv_line("rock", ""),
        "torn,line",
    ]
    tables = {
        "song_features": rows,
        "genre_groups": GROUPS,
        "feature_csv_lines": enumerate(lines),
    }
    return Warehouse.create(tmp_path_factory.mktemp("songs"), **tables)


def test_saved_ensemble_labels_lines_without_training_tables(spark, songs, tmp_path):
    model_dir = str(tmp_path / "model")
    with stopping_at("ensemble"):
        (Output(spark, model_dir) / "ensemble").publish_table(spark.range(1))
    with pytest.raises(FileNotFoundError, match="no finished version"):
        ensembles.label_feature_csv(spark, songs.path, model_dir=model_dir)

    unscored = [(2, "excluded"), (3, "bad_text"), (4, "bad_text"), (5, "malformed")]
    expected = [(0, "scored", 2, 2, 2, 2, "Rock"), (1, "scored", 1, 1, 1, 1, "Blues")]
    expected += [(*line, *[None] * 5) for line in unscored]
    assert_rows_equal(
        ensembles.apply_stored_ensemble(spark, songs.path, model_dir), expected
    )

    inference_warehouse = Warehouse.create(
        tmp_path / "in", feature_csv_lines=songs.records("feature_csv_lines")
    )
    path_args = [
        "--input",
        inference_warehouse.path,
        "--output",
        str(tmp_path),
        "--model",
        model_dir,
    ]
    cli.main(["label_feature_csv", *path_args])
    assert_rows_equal(
        read_parquet_output(spark, tmp_path / "line_predictions"), expected
    )
    assert_rows_equal(
        read_parquet_output(spark, tmp_path / "unscored_lines").drop_columns("line"),
        unscored,
    )


def test_ensemble_uses_best_hyperparameters(spark, songs, tmp_path):
    confusion_cells = (
        ensembles.tune_and_evaluate(spark, songs.path, str(tmp_path))
        .toArrow()
        .to_pylist()
    )
    class_name_pairs = {
        (cell["actual_name"], cell["predicted_name"]) for cell in confusion_cells
    }
    assert len(confusion_cells) == 4 and ("Blues", "Rock") in class_name_pairs

    balanced = songs.query(EXAMPLES_WITH_SPLIT_SQL).to_pylist()
    test_rows = [row for row in balanced if row["is_training"] == 0]
    for best_params in read_parquet_output(
        spark, tmp_path / "best_settings"
    ).to_pylist():
        model, alpha = best_params["model"], best_params["alpha"]
        vocab_params = {
            "max_words": best_params["max_words"],
            "max_df": best_params["max_df_percent"] / 100,
        }
        accuracy = cross_validate(balanced, model, alpha, **vocab_params)
        tolerance = 0.05 if model == "linear" else 1e-9
        assert best_params["mean_accuracy"] == pytest.approx(accuracy, abs=tolerance)
        dense_models = fit_dense_models(get_training_records(balanced), **vocab_params)
        predicted = getattr(dense_models, model)(
            [row["cleaned_lyrics"] for row in test_rows], alpha
        )
        expected = Counter(zip((row["group_no"] for row in test_rows), predicted))
        actual = {
            (cell["actual"], cell["predicted"]): cell[f"{model}_songs"]
            for cell in confusion_cells
        }
        assert Counter(actual) == expected
        saved_model = Classifiers.load(
            Output(spark, str(tmp_path / "tuned_models" / model))
        )
        assert (list(saved_model.scorers), saved_model.notes["alpha"]) == (
            [model],
            alpha,
        )
    assert sum(cell["vote_songs"] for cell in confusion_cells) == len(test_rows)


def test_exclusion_trials_balance_and_train_independently(spark, songs):
    trials = ensembles.compare_genre_exclusions(
        spark, songs.path, trials=["none", "edm,indie"]
    )
    with_exclusions, no_exclusions = trials.toArrow().sort_by("excluded").to_pylist()
    metrics = ["genre_rows", "classes", "trained", "tested", "baseline"]
    assert [no_exclusions[name] for name in metrics] == [20, 3, 45, 15, 1 / 3]
    assert [with_exclusions[name] for name in metrics] == [20, 2, 30, 10, 0.5]

    balanced = songs.query(EXAMPLES_WITH_SPLIT_SQL).to_pylist()
    test_rows = [row for row in balanced if row["is_training"] == 0]
    assert with_exclusions["text_length"] == len(test_rows[0]["cleaned_lyrics"])
    texts = [row["cleaned_lyrics"] for row in test_rows]
    predicted = fit_dense_models(get_training_records(balanced)).bernoulli(texts)
    num_correct = sum(
        label == row["group_no"] for label, row in zip(predicted, test_rows)
    )
    assert with_exclusions["bernoulli_accuracy"] == num_correct / len(test_rows)


def test_exclusion_trials_run_sequentially(spark, songs, monkeypatch):
    completed = spark.sparkContext.accumulator(0)
    completed_at_start = []

    def run_trial(_, trial):
        completed_at_start.append(completed.value)
        lazy_rdd = spark.sparkContext.parallelize([trial], 1).map(
            lambda x: completed.add(1) or [x]
        )
        return spark.createDataFrame(lazy_rdd, "excluded string")

    monkeypatch.setattr(ensembles, "_run_trial", run_trial)
    trials = ensembles.compare_genre_exclusions(spark, songs.path)
    assert_rows_equal(trials, [(trial,) for trial in ensembles.EXCLUSION_TRIALS])
    assert completed_at_start == [0, 1, 2, 3]


def test_training_run_applies_genre_exclusions_and_hyperparameters(spark, songs):
    options = {"excluded_genres": ["rock"], "alphas": {"multinomial": "1e15"}}
    test_df = experiments.train_and_evaluate(spark, songs.path, **options).filter(
        "is_training = 0"
    )
    columns = test_df.toArrow().to_pydict()
    assert set(columns["genre"]) == {"blues", "indie"} and set(
        columns["bernoulli"]
    ) == {1, 4}
    # Extreme smoothing makes all classes tie, and ties resolve to the lowest class label.
    assert set(columns["multinomial"]) == {1}
    cleaned_df = examples.clean_feature_table(
        spark, songs.path, excluded_genres=["rock", "blues"]
    )
    assert collect_sorted_tuples(cleaned_df.select("genre").distinct()) == [("indie",)]
    with pytest.raises(ValueError, match="no such model: forest"):
        classifiers.ensemble({"forest": 1})


def test_empty_training_set_yields_no_predictions(spark, tmp_path):
    warehouse = Warehouse.create(
        tmp_path, feature_csv_lines=[(1, build_csv_line("rock", "loud"))]
    )
    assert_rows_equal(
        ensembles.apply_stored_ensemble(spark, warehouse.path),
        [(1, "scored", *[None] * 5)],
    )
    assert_rows_equal(ensembles.tune_and_evaluate(spark, warehouse.path), [])
    trial = ensembles.compare_genre_exclusions(spark, warehouse.path, trials=["none"])
    assert_rows_equal(trial, [("none", None, None, 0, 0, 0, *[None] * 5)])
