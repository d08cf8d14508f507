"""End-to-end training pipelines, from a feature table or raw rosters to reports on four models."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lyricmill.functions.randomness import DEFAULT_SEED
from lyricmill.functions.titles import EXCLUDED_TERMS
from lyricmill.locations import Location
from lyricmill.models.classifier import Classifiers, Estimator
from lyricmill.models.term_table import COUNTS_COLUMN, TEXT_COLUMN
from lyricmill.models.vocabulary import TrainingSet, with_term_counts
from lyricmill.operators import evaluation, sampling
from lyricmill.operators.corpus import filter_song_files
from lyricmill.operators.partitioning import repartition_if_small
from lyricmill.operators.preparation import UNMODELLED_GENRES, prepare_examples
from lyricmill.operators.rosters import aggregate_roster_artists
from lyricmill.plans.classifiers import DEFAULT_ALPHAS, ESTIMATORS, ensemble
from lyricmill.plans.collection import collect_into_corpus
from lyricmill.plans.examples import publish_cleaned
from lyricmill.plans.features import FEATURE_TABLE_SCHEMA, publish_features
from lyricmill.plans.rosters import curate_rosters, read_published_roster_entries
from lyricmill.scratch import materialize
from lyricmill.session import run_concurrently
from lyricmill.sources.outputs import Output
from lyricmill.sources.stored_tables import get_corpus_table
from lyricmill.sources.tables import read_table

__all__ = ["train_and_evaluate", "rosters_to_reports"]

MODELS = [*ESTIMATORS, "vote"]

_EXAMPLE_KEY = ["row_id", "genre"]

PREDICTIONS_SCHEMA = (
    "row_id bigint, genre string, group_no int, is_training int, "
    + ", ".join(f"{model} int" for model in MODELS)
)


def train_and_evaluate(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    excluded_genres: Sequence[str] = UNMODELLED_GENRES,
    alphas: Mapping[str, float] = DEFAULT_ALPHAS,
) -> DataFrame:
    """Clean, balance and split the features, then train and test three models and a voting ensemble.

    Publishes `cleaned_csv`, `confusion_matrices`, `class_reports` and `predictions`. Returns
    `predictions`: every song in the balanced dataset with its training flag and, for test rows,
    four predictions. `alphas` maps model names to tuned alpha values.
    """
    features = read_table(spark, input_dir, "song_features")
    genre_groups = read_table(spark, input_dir, "genre_groups")
    output = Output.at(spark, output_dir)
    return run_experiment(features, genre_groups, output, seed, excluded_genres, alphas)


def run_experiment(
    features: DataFrame,
    genre_groups: DataFrame,
    output: Output,
    seed: int = DEFAULT_SEED,
    excluded_genres: Sequence[str] = UNMODELLED_GENRES,
    alphas: Mapping[str, float] = DEFAULT_ALPHAS,
) -> DataFrame:
    """Run the `train_and_evaluate` steps on `features`; `row_id` must be unique within a genre."""
    examples = prepare_examples(features, excluded_genres)
    is_training = sampling.is_in_training_split(_EXAMPLE_KEY, seed=seed).cast("int")
    split_examples = examples.balanced.withColumn("is_training", is_training)
    predictions, _ = run_concurrently(
        output.spark,
        lambda: (output / "predictions").publish_table(
            train_and_predict_ensemble(split_examples, ensemble(alphas))
        ),
        lambda: publish_cleaned(examples.cleaned, output),
    )
    outcomes = count_model_outcomes(predictions)
    publish_reports(
        outcomes,
        evaluation.build_confusion_matrix(outcomes, ["model"]),
        genre_groups,
        output,
    )
    return predictions


def train_and_predict_ensemble(
    examples: DataFrame, estimators: Mapping[str, Estimator]
) -> DataFrame:
    """Fit the models on examples where `is_training` is 1 and add predictions where it is 0.

    Each text is tokenized once, and its term counts are reused across all passes of all models.
    """
    dataset = examples.select(*_EXAMPLE_KEY, "group_no", "is_training", TEXT_COLUMN)
    dataset = materialize(
        with_term_counts(repartition_if_small(dataset, "row_id")), "examples"
    )
    train_df = dataset.filter("is_training = 1")
    test_df = dataset.filter("is_training = 0")
    models = Classifiers.fit(TrainingSet(train_df, key=_EXAMPLE_KEY), estimators)
    return train_df.drop(COUNTS_COLUMN).unionByName(
        models.vote(test_df), allowMissingColumns=True
    )


def count_model_outcomes(predictions: DataFrame) -> DataFrame:
    """Count test songs by `model`, `actual` class and `predicted` class.

    With at most one row per confusion matrix cell, one partition suffices and avoids later shuffles.
    """
    unpivoted = evaluation.unpivot_predictions(predictions, "group_no", MODELS)
    return evaluation.count_outcomes(unpivoted, ["model"]).coalesce(1)


def publish_reports(
    outcomes: DataFrame,
    matrix_cells: DataFrame,
    genre_groups: DataFrame,
    output: Output,
) -> None:
    """Publish `confusion_matrices` and `class_reports`, both labelled with class names."""
    matrices = evaluation.with_class_names(matrix_cells, genre_groups)
    reports = evaluation.build_classification_report(outcomes, ["model"], genre_groups)
    run_concurrently(
        output.spark,
        lambda: (output / "confusion_matrices").publish_table(matrices),
        lambda: (output / "class_reports").publish_table(reports),
    )


def rosters_to_reports(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    excluded_genres: Sequence[str] = UNMODELLED_GENRES,
    alphas: Mapping[str, float] = DEFAULT_ALPHAS,
    excluded_terms: Mapping[str, str] = EXCLUDED_TERMS,
    non_song_terms: Sequence[str] = (),
) -> DataFrame:
    """Run the full, resumable pipeline from raw rosters and catalog to model reports.

    The stages are `curate_rosters`, `build_corpus`, `build_feature_table` and
    `train_and_evaluate`. Each reads the previous stage's output and writes a marker file to
    `finished_stages` once all its outputs are published. A rerun with the same output directory
    resumes at the first stage without a marker; use a new directory to start from scratch.

    Returns each model's precision, recall and F1 per group, along with the group's size after
    balancing (`songs`) and its `support` in the test set.
    """
    output = Output.at(spark, output_dir)

    def collect_corpus() -> None:
        artists = aggregate_roster_artists(
            read_published_roster_entries(output), order=["artist"]
        )
        song_catalog = read_table(spark, input_dir, "song_catalog")
        term_filters = {
            "excluded_terms": excluded_terms,
            "non_song_terms": non_song_terms,
        }
        collect_into_corpus(artists, song_catalog, output, **term_filters)

    def build_features() -> None:
        songs = filter_song_files(get_corpus_table(output).read()).withColumn(
            "doc_id", F.col("song_id")
        )
        publish_features(
            repartition_if_small(songs, "doc_id"), input_dir, output, seed=seed
        )

    def train_models() -> None:
        features = (output / "features").read_table(FEATURE_TABLE_SCHEMA)
        genre_groups = read_table(spark, input_dir, "genre_groups")
        keyed_features = features.withColumnRenamed("doc_id", "row_id")
        run_experiment(
            keyed_features, genre_groups, output, seed, excluded_genres, alphas
        )

    _run_once(output, "rosters", lambda: curate_rosters(spark, input_dir, output.path))
    _run_once(output, "corpus", collect_corpus)
    _run_once(output, "features", build_features)
    _run_once(output, "models", train_models)
    return _compute_group_metrics(
        (output / "predictions").read_table(PREDICTIONS_SCHEMA)
    )


def _compute_group_metrics(predictions: DataFrame) -> DataFrame:
    group_sizes = predictions.groupBy("group_no").agg(F.count("*").alias("songs"))
    model_groups = group_sizes.withColumn("model", F.explode(F.lit(MODELS)))
    metrics = evaluation.compute_class_metrics(
        count_model_outcomes(predictions), ["model"]
    )
    join_keys = ["model", "group_no"]
    scores = model_groups.join(
        metrics.withColumnRenamed("label", "group_no"), join_keys, "left"
    )
    return scores.select(
        *join_keys, "songs", "support", "precision", "recall", "f1"
    ).fillna(0)


def _run_once(output: Output, stage: str, run: Callable[[], object]) -> None:
    marker = Location(output.spark, f"{output.path}/finished_stages/{stage}")
    if not marker.exists():
        run()
        marker.write_text("")
