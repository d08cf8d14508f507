"""Hyperparameter grid search with cross-validation.

For each fold, the vocabulary, vector norms, class weights and model are fitted on the other folds
only. All folds and candidates still share the same passes over the data.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lyricmill.functions.arrays import array_literal, let
from lyricmill.functions.choices import best_place
from lyricmill.functions.terms import squared_norm
from lyricmill.models.bayes import NaiveBayes
from lyricmill.models.folds import Folds
from lyricmill.models.huber import ModifiedHuber
from lyricmill.models.term_table import TermTable
from lyricmill.models.vocabulary import TermSettings, TrainingSet, sql_array
from lyricmill.scratch import materialize
from lyricmill.session import run_concurrently

ACCURACY_TOLERANCE = 1e-12

_FOLD_ACCURACY_SCHEMA = "candidate int, fold int, accuracy double"


def select_best_candidate(
    accuracies: DataFrame, candidates: Sequence[dict], schema: str
) -> DataFrame:
    """Return one row per candidate with its index, hyperparameters, `mean_accuracy` and `is_best`.

    Args:
        accuracies: (candidate, fold, accuracy) rows. All folds are weighted equally.
        candidates: hyperparameters of each candidate, ordered by candidate index.
        schema: names and types of the hyperparameters.
    """
    # Round off floating-point error so that ties do not depend on the summation order of the folds.
    mean_template = "round(avg(if(candidate = {}, accuracy, null)), 14)"
    means_sql = sql_array(map(mean_template.format, range(len(candidates))))
    settings = array_literal(list(candidates), f"array<struct<{schema}>>")
    candidates_df = accuracies.agg(F.expr(means_sql).alias("means")).select(
        "means", F.posexplode(settings).alias("candidate", "settings")
    )
    candidate_idx = F.col("candidate")
    return candidates_df.select(
        candidate_idx,
        "settings.*",
        F.col("means")[candidate_idx].alias("mean_accuracy"),
        (candidate_idx == best_place(F.col("means"), ACCURACY_TOLERANCE)).alias(
            "is_best"
        ),
    )


def cross_validate_bayes(
    training: TrainingSet,
    variants: Sequence[TermSettings],
    estimators: Sequence[NaiveBayes],
) -> DataFrame:
    """Cross-validate naive Bayes candidates and return (candidate, fold, accuracy) rows.

    The candidates are the Cartesian product of term settings and estimators, indexed with the
    estimator varying fastest. Models are not fitted individually: one aggregation by term computes
    the statistics for every fold and variant, and one join scores all held-out documents.
    """
    if len({type(estimator) for estimator in estimators}) != 1:
        raise ValueError("the estimators must share one event model")
    spark = training.rows.sparkSession
    binary = estimators[0].binary
    if not training.size:
        return spark.createDataFrame([], _FOLD_ACCURACY_SCHEMA)

    folds = Folds(training, variants)
    term_stats = _aggregate_out_of_fold_stats(folds, binary)
    fold_stats = folds.by_fold(term_stats, F.col("evidence"))
    (scales, biases), bands = run_concurrently(
        spark,
        lambda: _class_constants(folds, fold_stats, estimators),
        lambda: folds.measure(term_stats),
    )
    scale = folds.constant(scales, "array<array<double>>")
    weights = [
        estimator.weights(F.col("learned"), scale[i])
        for i, estimator in enumerate(estimators)
    ]
    return _fold_accuracies(
        folds.predict(TermTable(fold_stats, bands), weights, biases, binary)
    )


def cross_validate_linear(
    training: TrainingSet, estimator: ModifiedHuber, alphas: Sequence[float]
) -> DataFrame:
    """Cross-validate each regularization strength and return (candidate, fold, accuracy) rows.

    Folds that drop the same common terms (usually all of them) have identical feature vectors.
    They are trained in a single run, with each model giving zero weight to its held-out fold.
    """
    spark = training.rows.sparkSession
    num_classes = len(training.classes)
    if not training.size:
        return spark.createDataFrame([], _FOLD_ACCURACY_SCHEMA)

    folds = Folds(training, [training.settings])
    fold_groups = defaultdict(list)
    for fold, dropped_terms in enumerate(folds.common_terms[0]):
        fold_groups[tuple(dropped_terms)].append(fold)
    # The weight sums only precondition the solver, so they can come from any one fold.
    reference_set = training.dropping(next(iter(fold_groups)))
    vocabulary = reference_set.count_terms(estimator.statistics, [folds.fold_docs()])

    def train(
        dropped_terms: Sequence[str], fold_ids: list[int]
    ) -> tuple[DataFrame, list[float]]:
        problems = [
            problem
            for fold in fold_ids
            for alpha in alphas
            for problem in estimator.problems(
                folds.class_sizes[fold], alpha, held_out=fold
            )
        ]
        filtered_set = training.dropping(dropped_terms)
        return estimator.solve(
            problems, filtered_set, vocabulary, list_singletons=False
        )

    table = statistics = vocabulary.statistics.withColumn("variant", F.lit(0))
    runs = [
        partial(train, dropped_terms, fold_ids)
        for dropped_terms, fold_ids in fold_groups.items()
    ]
    bands, *solutions = run_concurrently(
        spark, lambda: folds.measure(statistics), *runs
    )

    stride = len(alphas) * num_classes
    weights_by_fold = {}
    biases = np.zeros((len(folds.numbers), len(alphas), num_classes))
    for run, (fold_ids, (weights, run_biases)) in enumerate(
        zip(fold_groups.values(), solutions)
    ):
        table = table.join(
            weights.toDF("term", f"run_{run}").hint("merge"), "term", "left"
        )
        biases[fold_ids] = np.reshape(
            run_biases, (len(fold_ids), len(alphas), num_classes)
        )
        for i, fold in enumerate(fold_ids):
            weights_by_fold[fold] = F.slice(f"run_{run}", i * stride + 1, stride)
    ordered_weights = F.array(*[weights_by_fold[fold] for fold in folds.numbers])
    term_table = TermTable(
        folds.by_fold(table.filter(F.col("doc_count") > 1), ordered_weights), bands
    )
    weights_by_alpha = [
        F.slice("learned", i * num_classes + 1, num_classes) for i in range(len(alphas))
    ]
    return _fold_accuracies(
        folds.predict(term_table, weights_by_alpha, [biases.tolist()], binary=False)
    )


def _fold_accuracies(predictions: DataFrame) -> DataFrame:
    is_correct = F.col("predicted").eqNullSafe(F.col("class_no")).cast("int")
    return predictions.groupBy("candidate", "fold").agg(
        F.avg(is_correct).alias("accuracy")
    )


def _aggregate_out_of_fold_stats(folds: Folds, binary: bool) -> DataFrame:
    """Aggregate the out-of-fold `evidence` per fold and class for each variant and term."""
    classes = range(len(folds.training.classes))

    def sum_out_of_fold(fold: int) -> Column:
        value_sql = "1" if binary else f"occurrences * units[{fold}]"
        class_sums = (
            f"sum(if(class_no = {k} and fold != {fold}, {value_sql}, 0))"
            for k in classes
        )
        return F.expr(sql_array(class_sums))

    tokenized = folds.training.rows.withColumn("found", folds.found_terms(binary))
    documents = folds.by_variant(tokenized, binary)
    if binary:
        postings = documents.withColumn("term", F.explode_outer("found"))
    else:
        postings = documents.withColumn("units", _units(folds)).select(
            "*", F.inline_outer("found")
        )
    term_stats = (
        postings.dropna(subset=["term"])
        .groupBy("variant", "term")
        .agg(
            F.count("*").alias("doc_count"),
            folds.fold_docs(),
            F.array(*map(sum_out_of_fold, folds.numbers)).alias("evidence"),
        )
    )
    return materialize(term_stats, "fold-terms")


def _units(folds: Folds) -> Column:
    """Return the inverse L2 norm of a document's `found` term counts for each fold.

    The norm varies by fold because a term close to `max_df` may be dropped in only some folds.
    """
    common_terms = folds.common_terms
    dropped_by_fold = array_literal(common_terms, "array<array<array<string>>>")[
        F.col("variant")
    ]
    all_common_terms = sorted(
        {term for variant in common_terms for terms in variant for term in terms}
    )

    def compute_inverse_norms(doc: Column) -> Column:
        def compute_inverse_norm(dropped_terms: Column) -> Column:
            excluded = F.filter(
                doc["common"],
                lambda entry: F.array_contains(dropped_terms, entry["term"]),
            )
            return 1 / F.sqrt(
                F.greatest(doc["squares"] - squared_norm(excluded), F.lit(1.0))
            )

        return F.transform(dropped_by_fold, compute_inverse_norm)

    doc_summary = F.struct(
        F.filter("found", lambda entry: entry["term"].isin(all_common_terms)).alias(
            "common"
        ),
        squared_norm(F.col("found")).alias("squares"),
    )
    return let(doc_summary, compute_inverse_norms)


def _class_constants(
    folds: Folds, fold_stats: DataFrame, estimators: Sequence[NaiveBayes]
) -> tuple[list, list]:
    """Compute the scales and biases, each indexed by variant, fold, estimator and class."""
    class_stats = fold_stats.filter("is_member").select(
        "variant", "fold", F.posexplode("learned").alias("class_no", "seen")
    )
    class_sizes = array_literal(folds.class_sizes, "array<array<bigint>>")
    size_col = class_sizes[F.col("fold")][F.col("class_no")]
    totals = F.array(
        *[F.sum(estimator.summand(F.col("seen"), size_col)) for estimator in estimators]
    )
    total_rows = (
        class_stats.groupBy("variant", "fold", "class_no")
        .agg(F.count("*"), totals)
        .collect()
    )

    shape = (
        len(folds.variants),
        len(folds.numbers),
        len(estimators),
        len(folds.training.classes),
    )
    scales, biases = np.zeros(shape), np.zeros(shape)
    for variant, fold, class_no, vocabulary_size, class_totals in total_rows:
        for i, (estimator, total) in enumerate(zip(estimators, class_totals)):
            class_size = folds.class_sizes[fold][class_no]
            scales[variant, fold, i, class_no] = estimator.scale(
                total, class_size, vocabulary_size
            )
            biases[variant, fold, i, class_no] = estimator.bias(total)
    return scales.tolist(), biases.tolist()
