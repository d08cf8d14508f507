"""Tests for jobs with a random train/test split: feature table, training and the full pipeline."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from lyricmill.plans import (
    collection_sql,
    examples_sql,
    experiments,
    features,
    features_sql,
)
from lyricmill.plans.rosters_sql import CURATED_NAMES, artist_key_sql
from lyricmill.sources.outputs import Output
from tests.dense_models import fit_dense_models
from tests.support import (
    assert_rows_equal,
    read_csv_output,
    read_parquet_output,
    collect_sorted_tuples,
)

# The corpus built by the end-to-end pipeline, projected to the `lyric_files` schema.
CHAINED_ARTISTS_SQL = f"""
SELECT genre, {artist_key_sql("artist")} AS artist_key, max(artist) AS last_pos
FROM ({CURATED_NAMES}) GROUP BY ALL
"""
CHAINED_CORPUS_SQL = f"""
SELECT row_number() OVER (ORDER BY song_id) AS doc_id, genre, title || '.txt' AS song, lyrics
FROM ({collection_sql.selected_songs_sql(CHAINED_ARTISTS_SQL)}) WHERE song_id = winner_song_id
"""


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_feature_table(spark, request, tmp_path, tables):
    warehouse = request.getfixturevalue(tables)
    features_df = features.build_feature_table(spark, warehouse.path, str(tmp_path))
    warehouse.assert_matches(
        features_df.drop("is_training"), features_sql.CAPPED_FEATURES
    )

    rows = features_df.toArrow().to_pylist()
    assert sum(row["is_training"] for row in rows) == math.ceil(len(rows) * 4 / 5)
    header, records = read_csv_output(spark, tmp_path / "features_csv")
    assert (len(header), header[2], header[-1]) == (12, "group", "isTraining")
    assert sorted(record[3] for record in records) == sorted(
        row["lyric_lines"] for row in rows
    )
    genre_counts = [
        (False, *pair) for pair in Counter(row["genre"] for row in rows).items()
    ]
    totals = read_parquet_output(spark, tmp_path / "accepted_songs")
    assert_rows_equal(totals, [*genre_counts, (True, "all", len(rows))])


def validate_and_get_test_rows(result, warehouse) -> list[dict]:
    """Validate a training run against reference SQL and dense models, and return its test rows."""
    balanced = warehouse.query(examples_sql.BALANCED_EXAMPLES)
    metadata_columns = ["row_id", "genre", "group_no"]
    assert_rows_equal(
        result.select(metadata_columns),
        collect_sorted_tuples(balanced.select(metadata_columns)),
    )

    rows = result.join(
        balanced.select(["row_id", "cleaned_lyrics"]), "row_id"
    ).to_pylist()
    train_rows = [row for row in rows if row["is_training"] == 1]
    test_rows = [row for row in rows if row["is_training"] == 0]
    assert abs(len(train_rows) - 0.8 * len(rows)) <= 2 * math.sqrt(len(rows)) + 1
    assert all(row[model] is None for row in train_rows for model in experiments.MODELS)

    dense_models = fit_dense_models(train_rows)
    texts = [row["cleaned_lyrics"] for row in test_rows]
    assert [row["multinomial"] for row in test_rows] == dense_models.multinomial(texts)
    assert [row["bernoulli"] for row in test_rows] == dense_models.bernoulli(texts)
    num_matches = sum(
        row["linear"] == expected
        for row, expected in zip(test_rows, dense_models.linear(texts))
    )
    assert num_matches >= 0.9 * len(test_rows)
    return test_rows


def assert_group_sizes(scores, warehouse) -> None:
    """Assert that balanced song counts per group match running each stage's SQL in sequence."""
    corpus = warehouse.query(CHAINED_CORPUS_SQL)
    features_with_id_sql = (
        f"SELECT doc_id AS row_id, * FROM ({features_sql.CAPPED_FEATURES})"
    )
    feature_table = warehouse.query(features_with_id_sql, lyric_files=corpus)
    balanced = warehouse.query(
        examples_sql.BALANCED_EXAMPLES, song_features=feature_table
    )
    sizes = Counter(balanced["group_no"].to_pylist())
    expected = [
        (model, *size) for model in experiments.MODELS for size in sizes.items()
    ]
    assert_rows_equal(scores.select(["model", "group_no", "songs"]), expected)


def test_training_run_handles_edge_case_rows(spark, awkward):
    assert validate_and_get_test_rows(
        experiments.train_and_evaluate(spark, awkward.path).toArrow(), awkward
    )


def test_training_run_beats_majority_class_baseline_and_reports_metrics(
    spark, sample, tmp_path
):
    result = experiments.train_and_evaluate(spark, sample.path, str(tmp_path)).toArrow()
    test_rows = validate_and_get_test_rows(result, sample)

    majority_class_count = max(Counter(row["group_no"] for row in test_rows).values())
    reports = read_parquet_output(spark, tmp_path / "class_reports").to_pylist()
    matrices = read_parquet_output(spark, tmp_path / "confusion_matrices").to_pylist()
    assert {r["class_name"] for r in reports} >= {"Blues", "Rock", "Rap", "Country"}
    assert {(c["actual"], c["actual_name"]) for c in matrices} >= {
        (1, "Blues"),
        (3, "Rap"),
    }
    for model in experiments.MODELS:
        num_correct = sum(row[model] == row["group_no"] for row in test_rows)
        (accuracy,) = [
            r["f1"] for r in reports if (r["model"], r["entry"]) == (model, "accuracy")
        ]
        assert num_correct > majority_class_count and accuracy == pytest.approx(
            num_correct / len(test_rows)
        )
        assert sum(cell["songs"] for cell in matrices if cell["model"] == model) == len(
            test_rows
        )
    _, cleaned_records = read_csv_output(spark, tmp_path / "cleaned_csv")
    assert len(cleaned_records) == len(sample.query(examples_sql.CLEANED_ROWS))


def test_pipeline_resumes_from_failed_stage(spark, sample, tmp_path, monkeypatch):
    def fail_stage(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(experiments, "publish_cleaned", fail_stage)
        experiments.rosters_to_reports(spark, sample.path, str(tmp_path))
    predictions_before_failure = collect_sorted_tuples(
        read_parquet_output(spark, tmp_path / "predictions")
    )
    scores = experiments.rosters_to_reports(spark, sample.path, str(tmp_path)).toArrow()

    output = Output(spark, str(tmp_path))
    output_names = [
        "rosters",
        "corpus",
        "features",
        "features_csv",
        "predictions",
        "cleaned_csv",
    ]
    assert [len(list((output / name).finished())) for name in output_names] == [
        1,
        1,
        1,
        1,
        2,
        1,
    ]
    assert_rows_equal(
        read_parquet_output(spark, tmp_path / "predictions"), predictions_before_failure
    )

    assert_group_sizes(scores, sample)
    for model in experiments.MODELS:
        group_scores = [row for row in scores.to_pylist() if row["model"] == model]
        num_correct = sum(row["recall"] * row["support"] for row in group_scores)
        assert num_correct > max(row["support"] for row in group_scores)


@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_pipeline_handles_edge_case_and_empty_tables(spark, request, tables):
    warehouse = request.getfixturevalue(tables)
    assert_group_sizes(experiments.rosters_to_reports(spark, warehouse.path), warehouse)
