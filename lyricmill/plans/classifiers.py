"""Training, tuning and inference jobs for the three genre classifiers."""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lyricmill.functions.choices import best_place, mask_score_at
from lyricmill.models import inspection, tuning
from lyricmill.models.bayes import DEFAULT_SMOOTHING, Bernoulli, Multinomial
from lyricmill.models.classifier import Classifiers, Estimator
from lyricmill.models.huber import DEFAULT_PENALTY, ModifiedHuber
from lyricmill.models.vocabulary import DEFAULT_TERMS, TermSettings, TrainingSet
from lyricmill.operators import catalog, corpus, evaluation, preparation, sampling
from lyricmill.operators.grouping import latest_per_key
from lyricmill.operators.joins import broadcast_if_small
from lyricmill.operators.lyrics import clean_and_filter_lyrics
from lyricmill.operators.partitioning import repartition_if_small
from lyricmill.operators.rosters import audit_artists
from lyricmill.plans.lyrics import read_lemmas
from lyricmill.plans.rosters import read_roster_artists
from lyricmill.plans.terms import read_training_set
from lyricmill.scratch import materialize
from lyricmill.session import run_concurrently
from lyricmill.sources.outputs import Output
from lyricmill.sources.tables import read_table, read_texts

__all__ = [
    "multinomial_nb_fit",
    "bernoulli_nb_fit",
    "huber_linear_fit",
    "multinomial_nb_predict",
    "bernoulli_nb_predict",
    "huber_linear_predict",
    "top_terms_per_group",
    "predict_subgenre",
    "genre_error_breakdown",
    "holdout_confusion_matrix",
    "tune_bernoulli_alpha",
    "tune_multinomial_grid",
    "tune_huber_penalty",
    "classify_catalog_songs",
    "ensemble_label_corpus",
    "audit_rosters",
]

ESTIMATORS = {
    "linear": ModifiedHuber,
    "multinomial": Multinomial,
    "bernoulli": Bernoulli,
}
# Alpha is the regularization strength for the linear model and the smoothing for naive Bayes.
DEFAULT_ALPHAS = {name: estimator.alpha for name, estimator in ESTIMATORS.items()}

# Default hyperparameter grids for the tuning jobs.
BERNOULLI_ALPHAS = tuple(0.0001 + step * 0.0999 / 7 for step in range(8))
MULTINOMIAL_ALPHAS = (0.0001, DEFAULT_SMOOTHING, 0.1)
LINEAR_ALPHAS = (0.0001, 0.001, 0.01)
MAX_WORDS = (1, 2)
MAX_DF_PERCENTS = (50, 100)


def ensemble(alphas: Mapping[str, float] = DEFAULT_ALPHAS) -> dict[str, Estimator]:
    """Build the three estimators, keyed by name. Any missing from `alphas` use their default."""
    if unknown := alphas.keys() - ESTIMATORS.keys():
        raise ValueError(f"no such model: {', '.join(sorted(unknown))}")
    merged_alphas = {**DEFAULT_ALPHAS, **alphas}
    return {
        name: estimator(float(merged_alphas[name]))
        for name, estimator in ESTIMATORS.items()
    }


def multinomial_nb_fit(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    alpha: float = DEFAULT_SMOOTHING,
) -> DataFrame:
    """Train multinomial naive Bayes and save it as `multinomial_model`.

    Returns the log probability of each term observed in each group. A group's "<other>" row holds
    the value for each of its unobserved terms.
    """
    model = _fit(spark, input_dir, {"multinomial": Multinomial(alpha)})
    saved_model = model.save(Output.at(spark, output_dir) / "multinomial_model")
    weights = inspection.list_weights(saved_model, "multinomial", with_bias=False)
    return weights.toDF("group_no", "term", "log_prob")


def bernoulli_nb_fit(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    alpha: float = DEFAULT_SMOOTHING,
) -> DataFrame:
    """Train Bernoulli naive Bayes and save it as `bernoulli_model`.

    Returns the log odds of each term observed in each group. A group's "<other>" row holds the
    value for each of its unobserved terms, and "<bias>" holds its log probability of a text that
    contains no vocabulary terms.
    """
    model = _fit(spark, input_dir, {"bernoulli": Bernoulli(alpha)})
    saved_model = model.save(Output.at(spark, output_dir) / "bernoulli_model")
    weights = inspection.list_weights(saved_model, "bernoulli")
    return weights.withColumnRenamed("label", "group_no")


def huber_linear_fit(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    alpha: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Train the linear model with modified Huber loss and save it as `linear_model`.

    Returns each group's coefficient for every vocabulary term, and its intercept as "<bias>".
    """
    model = _fit(spark, input_dir, {"linear": ModifiedHuber(alpha)})
    saved_model = model.save(Output.at(spark, output_dir) / "linear_model")
    return inspection.list_weights(saved_model, "linear").withColumnRenamed(
        "label", "group_no"
    )


def multinomial_nb_predict(
    spark: SparkSession, input_dir: str, alpha: float = DEFAULT_SMOOTHING
) -> DataFrame:
    """Predict each held-out song's group with multinomial naive Bayes and uniform priors."""
    return _predict_test_rows(spark, input_dir, Multinomial(alpha))


def bernoulli_nb_predict(
    spark: SparkSession, input_dir: str, alpha: float = DEFAULT_SMOOTHING
) -> DataFrame:
    """Predict each held-out song's group with Bernoulli naive Bayes, which models term absence."""
    return _predict_test_rows(spark, input_dir, Bernoulli(alpha))


def huber_linear_predict(
    spark: SparkSession, input_dir: str, alpha: float = DEFAULT_PENALTY
) -> DataFrame:
    """Predict each held-out song's group with the modified Huber linear model."""
    return _predict_test_rows(spark, input_dir, ModifiedHuber(alpha))


def top_terms_per_group(
    spark: SparkSession, input_dir: str, limit: int = inspection.TOP_TERMS
) -> DataFrame:
    """Return the most predictive terms for each group in the multinomial model."""
    model = _fit(spark, input_dir, {"multinomial": Multinomial()})
    top_terms = inspection.top_terms_by_class(model, "multinomial", limit)
    return top_terms.withColumnRenamed("label", "group_no")


def predict_subgenre(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict the top two genres, rather than genre groups, for each held-out song."""
    model = _fit(spark, input_dir, {"scores": Multinomial()}, label="genre")
    scores, best_idx = F.col("scores"), F.col("best")
    scored = model.score(_read_test_rows(spark, input_dir, "genre"))
    return scored.withColumn("best", best_place(scores)).select(
        "row_id",
        "genre",
        model.label(best_idx).alias("predicted"),
        model.label(best_place(mask_score_at(scores, best_idx))).alias("runner_up"),
    )


def genre_error_breakdown(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the most common misclassifications per genre for both naive Bayes models."""
    estimators = {"multinomial": Multinomial(), "bernoulli": Bernoulli()}
    test_rows = _read_test_rows(spark, input_dir, "genre", "group_no").dropna()
    votes = _fit(spark, input_dir, estimators).vote(test_rows)
    predictions = evaluation.unpivot_predictions(votes, "group_no", list(estimators))
    group_by = ["model", "genre"]
    return evaluation.find_top_misclassifications(
        evaluation.count_outcomes(predictions, group_by), group_by
    )


def holdout_confusion_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the confusion matrix of actual versus predicted groups for held-out songs.

    Uses predictions from `multinomial_nb_predict`. Zero-count cells are included.
    """
    predictions = multinomial_nb_predict(spark, input_dir).withColumnRenamed(
        "group_no", "actual"
    )
    return evaluation.build_confusion_matrix(
        evaluation.count_outcomes(predictions, []), []
    )


def tune_bernoulli_alpha(
    spark: SparkSession, input_dir: str, alphas: Sequence[float] = BERNOULLI_ALPHAS
) -> DataFrame:
    """Tune Bernoulli naive Bayes smoothing with stratified five-fold cross-validation."""
    return search_bernoulli(_read_cv_training_set(spark, input_dir), alphas)


def tune_multinomial_grid(
    spark: SparkSession,
    input_dir: str,
    max_words: Sequence[int] = MAX_WORDS,
    max_df_percents: Sequence[int] = MAX_DF_PERCENTS,
    alphas: Sequence[float] = MULTINOMIAL_ALPHAS,
) -> DataFrame:
    """Grid search multinomial term settings and smoothing with five-fold cross-validation."""
    return search_multinomial(
        _read_cv_training_set(spark, input_dir), max_words, max_df_percents, alphas
    )


def tune_huber_penalty(
    spark: SparkSession, input_dir: str, alphas: Sequence[float] = LINEAR_ALPHAS
) -> DataFrame:
    """Tune the linear model's regularization with stratified five-fold cross-validation."""
    return search_linear(_read_cv_training_set(spark, input_dir), alphas)


def build_cv_training_set(rows: DataFrame) -> TrainingSet:
    """Build a training set with stratified cross-validation folds for the `search_*` functions."""
    folds = sampling.with_stratified_folds(
        rows.select("row_id", "group_no"), "group_no", ["row_id"]
    )
    cv_rows = materialize(
        rows.join(broadcast_if_small(folds.drop("group_no")), "row_id"), "folds"
    )
    return TrainingSet(repartition_if_small(cv_rows, "row_id"))


def search_bernoulli(
    training: TrainingSet, alphas: Sequence[float] = BERNOULLI_ALPHAS
) -> DataFrame:
    """Run the `tune_bernoulli_alpha` search on a training set from `build_cv_training_set`."""
    accuracies = tuning.cross_validate_bayes(
        training, [DEFAULT_TERMS], [*map(Bernoulli, alphas)]
    )
    return _select_best_alpha(accuracies, alphas)


def search_multinomial(
    training: TrainingSet,
    max_words: Sequence[int] = MAX_WORDS,
    max_df_percents: Sequence[int] = MAX_DF_PERCENTS,
    alphas: Sequence[float] = MULTINOMIAL_ALPHAS,
) -> DataFrame:
    """Run the `tune_multinomial_grid` search on a training set from `build_cv_training_set`."""
    term_grid = list(itertools.product(max_words, max_df_percents))
    term_settings = [
        TermSettings(max_ngram, percent / 100) for max_ngram, percent in term_grid
    ]
    accuracies = tuning.cross_validate_bayes(
        training, term_settings, [*map(Multinomial, alphas)]
    )
    candidates = [
        {"max_words": max_ngram, "max_df_percent": percent, "alpha": alpha}
        for (max_ngram, percent), alpha in itertools.product(term_grid, alphas)
    ]
    schema = "max_words int, max_df_percent int, alpha double"
    return tuning.select_best_candidate(accuracies, candidates, schema)


def search_linear(
    training: TrainingSet, alphas: Sequence[float] = LINEAR_ALPHAS
) -> DataFrame:
    """Run the `tune_huber_penalty` search on a training set from `build_cv_training_set`."""
    return _select_best_alpha(
        tuning.cross_validate_linear(training, ModifiedHuber(), alphas), alphas
    )


def classify_catalog_songs(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict a group for every catalog song with enough text, even if no roster lists its artist.

    Saves `multinomial_model`, scores with the saved model and publishes `catalog_predictions`.
    """
    output = Output.at(spark, output_dir)
    song_catalog = read_table(spark, input_dir, "song_catalog")
    songs = latest_per_key(song_catalog, ["song_id"], ["fetched_at"])
    model, lemmas = run_concurrently(
        spark,
        lambda: _fit(spark, input_dir, {"multinomial": Multinomial()}),
        lambda: read_lemmas(spark, input_dir),
    )
    texts = clean_and_filter_lyrics(
        songs.select("song_id", "artist", "lyrics"), ["song_id"], lemmas
    )
    predictions = model.save(output / "multinomial_model").predict(texts)
    table = predictions.select("song_id", "artist", "multinomial.*")
    return (output / "catalog_predictions").publish_table(table)


def ensemble_label_corpus(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    alphas: Mapping[str, float] = DEFAULT_ALPHAS,
) -> DataFrame:
    """Train the three-model ensemble and use it to validate each song's directory-derived label.

    Saves `ensemble_model`. For each song with enough text, returns the group derived from its
    directory, the three predictions, the ensemble `vote` and whether it `agrees` with that group.
    """
    models, lemmas = run_concurrently(
        spark,
        lambda: _fit(spark, input_dir, ensemble(alphas)),
        lambda: read_lemmas(spark, input_dir),
    )
    saved_models = models.save(Output.at(spark, output_dir) / "ensemble_model")
    songs = corpus.filter_song_files(read_texts(spark, input_dir, "lyric_files"))
    labelled = corpus.with_group(songs, read_table(spark, input_dir, "genre_groups"))
    texts = clean_and_filter_lyrics(
        labelled.select("doc_id", "group_no", "lyrics"), ["doc_id"], lemmas
    )
    return saved_models.vote(texts).withColumn(
        "agrees", F.col("vote") == F.col("group_no")
    )


def audit_rosters(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the rosters against each artist's lyrics, and suggest a group for unlisted artists.

    Each artist is evaluated on the multinomial model's predictions for their top songs. Publishes
    `contradicted_artists` (one row per artist and roster genre) and `unlisted_artists`. Returns
    every evaluated artist with the metrics and `verdict` from `audit_artists`.
    """
    output = Output.at(spark, output_dir)
    song_catalog = read_table(spark, input_dir, "song_catalog")
    top_songs = catalog.top_songs(catalog.get_latest_songs(song_catalog))
    model, lemmas, songs = run_concurrently(
        spark,
        lambda: _fit(spark, input_dir, {"decision": Multinomial()}),
        lambda: read_lemmas(spark, input_dir),
        lambda: catalog.with_lyrics(
            top_songs.select("song_id", "artist_key", "fetched_at"), song_catalog
        ),
    )
    predictions = model.predict(
        clean_and_filter_lyrics(songs.drop("fetched_at"), ["song_id"], lemmas)
    )
    roster_artists = read_roster_artists(spark, input_dir).select("genre", "artist_key")
    roster_artists = corpus.with_group(
        roster_artists, read_table(spark, input_dir, "genre_groups")
    )
    audit = audit_artists(
        predictions.select("artist_key", "decision.predicted"), roster_artists
    )
    audit = materialize(audit, "audit")

    def filter_by_verdict(verdict: str) -> DataFrame:
        filtered = audit.filter(F.col("verdict") == verdict)
        return filtered.select("artist_key", "songs", "predicted", "votes_for")

    contradicted = filter_by_verdict("contradicted").join(roster_artists, "artist_key")
    (output / "contradicted_artists").publish_table(contradicted)
    (output / "unlisted_artists").publish_table(filter_by_verdict("unlisted"))
    return audit


def _fit(
    spark: SparkSession,
    input_dir: str,
    estimators: Mapping[str, Estimator],
    label: str = "group_no",
) -> Classifiers:
    return Classifiers.fit(read_training_set(spark, input_dir, label), estimators)


def _read_test_rows(spark: SparkSession, input_dir: str, *labels: str) -> DataFrame:
    return preparation.select_test_rows(
        read_texts(spark, input_dir, "song_features"), *labels
    )


def _predict_test_rows(
    spark: SparkSession, input_dir: str, estimator: Estimator
) -> DataFrame:
    model = _fit(spark, input_dir, {"decision": estimator})
    predictions = model.predict(_read_test_rows(spark, input_dir, "group_no"))
    return predictions.select("row_id", "group_no", "decision.*")


def _read_cv_training_set(spark: SparkSession, input_dir: str) -> TrainingSet:
    features = read_table(spark, input_dir, "song_features")
    return build_cv_training_set(preparation.select_training_rows(features))


def _select_best_alpha(accuracies: DataFrame, alphas: Sequence[float]) -> DataFrame:
    ranked = tuning.select_best_candidate(
        accuracies, [{"alpha": alpha} for alpha in alphas], "alpha double"
    )
    return ranked.withColumnRenamed("candidate", "step")
