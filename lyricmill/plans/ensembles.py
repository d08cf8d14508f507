"""Ensemble jobs: training data selection, hyperparameter tuning, persistence and batch scoring."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lyricmill.functions.arrays import array_literal
from lyricmill.functions.choices import majority
from lyricmill.models.classifier import Classifiers
from lyricmill.models.term_table import TEXT_COLUMN
from lyricmill.models.vocabulary import (
    DEFAULT_TERMS,
    TermSettings,
    TrainingSet,
    with_term_counts,
)
from lyricmill.operators import evaluation, preparation
from lyricmill.operators.lyrics import MIN_CLEANED_LENGTH
from lyricmill.operators.partitioning import repartition_if_small
from lyricmill.operators.preparation import UNMODELLED_GENRES, prepare_examples
from lyricmill.plans import classifiers
from lyricmill.plans.classifiers import DEFAULT_ALPHAS, ESTIMATORS, ensemble
from lyricmill.plans.experiments import (
    MODELS,
    count_model_outcomes,
    publish_reports,
    train_and_predict_ensemble,
)
from lyricmill.scratch import materialize
from lyricmill.session import run_concurrently
from lyricmill.sources.feature_csv import parse_feature_lines
from lyricmill.sources.outputs import Output
from lyricmill.sources.tables import read_table, read_texts

__all__ = [
    "compare_genre_exclusions",
    "tune_and_evaluate",
    "store_ensemble",
    "label_feature_csv",
    "apply_stored_ensemble",
]

NO_EXCLUSIONS = "none"
EXCLUSION_TRIALS = (NO_EXCLUSIONS, "edm", "indie", "edm,indie")

_SEARCHES = {
    "linear": classifiers.search_linear,
    "multinomial": classifiers.search_multinomial,
    "bernoulli": classifiers.search_bernoulli,
}
_BEST_PARAMS_SCHEMA = (
    "model string, candidate int, alpha double, max_words int, max_df_percent int,"
    " mean_accuracy double"
)


def compare_genre_exclusions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    trials: Sequence[str] = EXCLUSION_TRIALS,
) -> DataFrame:
    """Train and test the ensemble once for each list of excluded genres, to compare accuracies.

    A trial is a comma-separated list of genres, or "none". Each trial cleans and balances the rows
    independently and splits them by `is_training`. Texts shorter than the feature job's minimum are
    dropped, since one of them would set the truncation length for all texts. Publishes the result
    as `genre_exclusions`; `baseline` is the majority-class accuracy on the test set.
    """
    features = read_table(spark, input_dir, "song_features")
    features = features.filter(F.length(TEXT_COLUMN) >= MIN_CLEANED_LENGTH)
    # Run trials sequentially so that only one trial's weights and broadcasts are in memory.
    results = [materialize(_run_trial(features, trial), "trial") for trial in trials]
    comparison = reduce(DataFrame.union, results)
    return (Output.at(spark, output_dir) / "genre_exclusions").publish_table(comparison)


def tune_and_evaluate(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    excluded_genres: Sequence[str] = UNMODELLED_GENRES,
) -> DataFrame:
    """Tune each model's hyperparameters, then train and evaluate the ensemble with the best ones.

    The cleaned and balanced rows are split by `is_training`, and tuning uses only the training
    rows. Publishes `best_settings`, `tuned_models/<model>`, `confusion_matrices` and
    `class_reports`. Returns the four confusion matrices pivoted by model, with the best candidate
    indices in each row. With no training rows, publishes nothing and returns an empty DataFrame.
    """
    output = Output.at(spark, output_dir)
    groups = read_table(spark, input_dir, "genre_groups")
    examples = prepare_examples(
        read_table(spark, input_dir, "song_features"), excluded_genres
    )
    dataset = examples.balanced.filter("is_training IN (0, 1)")
    dataset = materialize(
        dataset.select("row_id", "group_no", "is_training", TEXT_COLUMN), "examples"
    )
    training = classifiers.build_cv_training_set(
        preparation.select_training_rows(dataset)
    )
    if not training.size:
        matrices = spark.createDataFrame(
            [], "model string, actual int, predicted int, songs bigint"
        )
        return _pivot_confusion_matrices(matrices, groups, dict.fromkeys(ESTIMATORS))

    best_params = run_concurrently(
        spark, *(partial(_find_best_params, name, training) for name in _SEARCHES)
    )
    (output / "best_settings").publish_table(
        spark.createDataFrame(best_params, _BEST_PARAMS_SCHEMA)
    )
    test_rows = repartition_if_small(
        preparation.select_test_rows(dataset, "group_no"), "row_id"
    )
    predictions = test_rows.drop(TEXT_COLUMN)
    for model in _fit_and_save_tuned_models(
        training, best_params, output / "tuned_models", examples.text_length
    ):
        predictions = predictions.join(
            model.vote(test_rows).drop("group_no", "vote"), "row_id"
        )
    predictions = predictions.withColumn("vote", majority(F.array(*ESTIMATORS)))
    outcomes = materialize(count_model_outcomes(predictions), "outcomes")

    # Add zero-count diagonal cells to include classes that appear only in the training set.
    classes = dataset.select("group_no").distinct()
    diagonal = classes.select(
        F.explode(F.lit(MODELS)), "group_no", "group_no", F.lit(0)
    )
    matrices = evaluation.build_confusion_matrix(outcomes.union(diagonal), ["model"])
    publish_reports(outcomes, matrices, groups, output)
    return _pivot_confusion_matrices(
        matrices,
        groups,
        {params["model"]: params["candidate"] for params in best_params},
    )


def store_ensemble(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    excluded_genres: Sequence[str] = UNMODELLED_GENRES,
    alphas: Mapping[str, float] = DEFAULT_ALPHAS,
) -> DataFrame:
    """Train the ensemble on the cleaned, balanced training rows and save it as `ensemble`.

    The text length, excluded genres and class names are saved as metadata, so `label_feature_csv`
    needs no other configuration. Returns the number of training `examples` per group.
    """
    examples = prepare_examples(
        read_table(spark, input_dir, "song_features"), excluded_genres
    )
    training_rows = repartition_if_small(
        preparation.select_training_rows(examples.balanced), "row_id"
    )
    training_rows = materialize(with_term_counts(training_rows), "examples")
    models = Classifiers.fit(TrainingSet(training_rows), ensemble(alphas))
    class_names = evaluation.get_class_names(
        read_table(spark, input_dir, "genre_groups")
    )
    class_names = dict(
        class_names.filter(F.col("group_no").isin(models.classes)).collect()
    )
    models.save(
        Output(spark, output_dir) / "ensemble",
        text_length=examples.text_length,
        excluded_genres=list(excluded_genres),
        class_names=[class_names.get(label) for label in models.classes],
    )
    return training_rows.groupBy("group_no").agg(F.count("*").alias("examples"))


def label_feature_csv(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str,
) -> DataFrame:
    """Score the lines of a feature CSV with the ensemble `store_ensemble` saved to `model_dir`.

    Does no training, and preprocesses texts the same way as the training data. Publishes the result
    as `line_predictions`, and `unscored_lines` with their text. Each line has the same `status` as
    in `load_feature_csv`, with "ok" replaced by "excluded", "bad_text" or "scored".

    Raises:
        FileNotFoundError: the ensemble is missing or was only partially written.
    """
    models = Classifiers.load(Output(spark, model_dir) / "ensemble")
    output = Output.at(spark, output_dir)
    excluded_genres = models.notes["excluded_genres"]
    status = F.when(F.col("status") != "ok", F.col("status"))
    status = status.when(F.col("genre").isin(excluded_genres), "excluded")
    status = status.when(
        preparation.is_model_eligible(excluded_genres), "scored"
    ).otherwise("bad_text")
    is_scored = F.col("status") == "scored"
    lines = parse_feature_lines(read_texts(spark, input_dir, "feature_csv_lines"))
    lines = lines.withColumn("status", status).select(
        "line_id",
        "status",
        F.when(~is_scored, F.col("line")).alias("line"),
        F.when(
            is_scored, preparation.clean_and_truncate_text(models.notes["text_length"])
        ).alias(TEXT_COLUMN),
    )
    lines = materialize(lines, "lines")

    class_names = array_literal(models.notes["class_names"], "array<string>")
    classes = array_literal(models.classes, f"array<{models.label_type}>")
    votes = models.vote(lines.filter(is_scored).select("line_id", TEXT_COLUMN))
    votes = votes.withColumn(
        "vote_name", F.map_from_arrays(classes, class_names)[F.col("vote")]
    )
    (output / "unscored_lines").publish_table(
        lines.filter(~is_scored).drop(TEXT_COLUMN)
    )
    predictions = lines.select("line_id", "status").join(votes, "line_id", "left")
    return (output / "line_predictions").publish_table(predictions)


def apply_stored_ensemble(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run `label_feature_csv`, first calling `store_ensemble` if the output has no ensemble yet."""
    output = Output.at(spark, output_dir)
    if not (output / "ensemble").exists():
        store_ensemble(spark, input_dir, output.path)
    return label_feature_csv(spark, input_dir, output.path, model_dir=output.path)


def _run_trial(features: DataFrame, trial: str) -> DataFrame:
    examples = prepare_examples(
        features, [] if trial == NO_EXCLUSIONS else trial.split(",")
    )
    by_group = train_and_predict_ensemble(examples.balanced, ensemble()).groupBy(
        "group_no"
    )
    by_group = by_group.agg(
        F.count_if(F.col("is_training") == 1).alias("trained"),
        F.count_if(F.col("is_training") == 0).alias("tested"),
        *(
            F.count_if(F.col(model) == F.col("group_no")).alias(model)
            for model in MODELS
        ),
    )
    test_count = F.when((F.sum("trained") > 0) & (F.sum("tested") > 0), F.sum("tested"))
    return by_group.agg(
        F.lit(trial).alias("excluded"),
        F.lit(examples.text_length).cast("int").alias("text_length"),
        F.lit(examples.genre_rows).cast("bigint").alias("genre_rows"),
        F.count_if(F.col("trained") > 0).alias("classes"),
        *(
            F.coalesce(F.sum(split), F.lit(0)).alias(split)
            for split in ("trained", "tested")
        ),
        (F.max("tested") / test_count).alias("baseline"),
        *((F.sum(model) / test_count).alias(f"{model}_accuracy") for model in MODELS),
    )


def _find_best_params(model: str, training: TrainingSet) -> dict:
    cv_results = _SEARCHES[model](training).withColumnRenamed("step", "candidate")
    defaults = {
        "max_words": DEFAULT_TERMS.max_words,
        "max_df_percent": round(100 * DEFAULT_TERMS.max_df),
    }
    return {
        "model": model,
        **defaults,
        **cv_results.filter("is_best").drop("is_best").first().asDict(),
    }


def _fit_and_save_tuned_models(
    training: TrainingSet, best_params: list[dict], output: Output, text_length: int
) -> list[Classifiers]:
    """Fit and save each tuned model. Models with the same term settings are fitted together."""
    params_by_term_settings = defaultdict(dict)
    for params in best_params:
        params_by_term_settings[
            TermSettings(params["max_words"], params["max_df_percent"] / 100)
        ][params["model"]] = params
    saved_models = []
    for term_settings, params_by_model in params_by_term_settings.items():
        estimators = {
            name: ESTIMATORS[name](params["alpha"])
            for name, params in params_by_model.items()
        }
        models = Classifiers.fit(
            TrainingSet(training.rows, settings=term_settings), estimators
        )
        for name, params in params_by_model.items():
            saved_models.append(
                models.only(name).save(output / name, text_length=text_length, **params)
            )
    return saved_models


def _pivot_confusion_matrices(
    matrices: DataFrame, groups: DataFrame, best_candidates: dict[str, int]
) -> DataFrame:
    pivoted = (
        matrices.groupBy("actual", "predicted").pivot("model", MODELS).sum("songs")
    )
    return evaluation.with_class_names(pivoted, groups).select(
        *("actual", "predicted", "actual_name", "predicted_name"),
        *(F.col(model).alias(f"{model}_songs") for model in MODELS),
        F.lit(best_candidates["linear"]).cast("int").alias("linear_step"),
        F.lit(best_candidates["multinomial"])
        .cast("int")
        .alias("multinomial_candidate"),
        F.lit(best_candidates["bernoulli"]).cast("int").alias("bernoulli_step"),
    )
