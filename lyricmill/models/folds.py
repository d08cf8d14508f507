"""Per-fold training statistics for cross-validation, and held-out scoring in a single join."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lyricmill.functions.arrays import array_literal
from lyricmill.functions.choices import best_place
from lyricmill.functions.terms import words_in_term
from lyricmill.models.classifier import class_scores
from lyricmill.models.term_table import (
    TEXT_COLUMN,
    FrequencyBand,
    TermTable,
    measure_bands,
)
from lyricmill.models.vocabulary import (
    TermSettings,
    TrainingSet,
    count_common_terms,
    counted_terms,
    distinct_terms,
    sql_array,
)


class Folds:
    """A non-empty training set with a `fold` column, evaluated under several term settings.

    Attributes:
        class_sizes: the number of training rows per fold and class, excluding held-out rows.
        max_docs: the maximum training document frequency of a vocabulary term, per variant
            and fold.
    """

    def __init__(self, training: TrainingSet, variants: Sequence[TermSettings]):
        self.training = training
        self.variants = list(variants)
        self.max_words = max(variant.max_words for variant in variants)
        held_out_counts = training.rows.groupBy("fold", "class_no").count().collect()
        self.numbers = range(max(row["fold"] for row in held_out_counts) + 1)
        self.class_sizes = [list(training.class_sizes) for _ in self.numbers]
        for fold, class_index, count in held_out_counts:
            self.class_sizes[fold][class_index] -= count
        self.max_docs = [
            [variant.max_docs(sum(sizes)) for sizes in self.class_sizes]
            for variant in variants
        ]

    def fold_docs(self) -> Column:
        """Aggregate a term's postings into an array of per-fold document frequencies."""
        counts_sql = sql_array(f"sum(if(fold = {fold}, 1, 0))" for fold in self.numbers)
        return F.expr(counts_sql).alias("fold_docs")

    @cached_property
    def common_terms(self) -> list[list[list[str]]]:
        """The sorted terms that exceed `max_docs` in the training split, per variant and fold."""
        active_limits = [
            limit
            for limits in self.max_docs
            for limit, sizes in zip(limits, self.class_sizes)
            if limit < sum(sizes)
        ]
        term_counts = []
        if active_limits:
            aggs = [self.fold_docs()]
            df = count_common_terms(
                self.training.rows, min(active_limits), self.max_words, aggs
            )
            term_counts = sorted(df.collect())
        return [
            [
                [
                    term
                    for term, total, by_fold in term_counts
                    if total - by_fold[fold] > limit
                ]
                for fold, limit in enumerate(limits)
            ]
            for limits in self.max_docs
        ]

    def found_terms(self, binary: bool) -> Column:
        """Extract a document's terms for all variants: distinct if `binary`, else with counts."""
        return (distinct_terms if binary else counted_terms)(self.max_words)

    def by_variant(self, df: DataFrame, binary: bool) -> DataFrame:
        """Replicate each row per `variant`, filtering `found` by that variant's n-gram limit."""
        ngram_limits = F.lit([variant.max_words for variant in self.variants])
        exploded_df = df.select(
            "*", F.posexplode(ngram_limits).alias("variant", "max_words")
        )
        limit = F.col("max_words")
        filtered = F.filter(
            "found", lambda x: words_in_term(x if binary else x["term"]) <= limit
        )
        variant_terms = F.when(limit == self.max_words, F.col("found")).otherwise(
            filtered
        )
        return exploded_df.withColumn("found", variant_terms).drop("max_words")

    def by_fold(self, stats_df: DataFrame, fold_values: Column) -> DataFrame:
        """Explode (variant, term, doc_count, fold_docs) rows into one row per `fold`.

        Each row gets its fold's element of `fold_values` as `learned`, and an `is_member` flag
        for whether the term is in that fold's vocabulary.
        """
        exploded_df = stats_df.select(
            "*", F.posexplode_outer(fold_values).alias("fold", "learned")
        )
        held_out_docs = F.col("fold_docs")[F.col("fold")]
        limit = self.constant(self.max_docs, "bigint")
        in_vocabulary = (F.col("doc_count") - held_out_docs).between(1, limit)
        return exploded_df.withColumns(
            {"held_out_docs": held_out_docs, "is_member": in_vocabulary}
        )

    def constant(self, values: list[list], data_type: str) -> Column:
        """Look up each row's value in nested lists indexed by variant and fold."""
        lookup = array_literal(values, f"array<array<{data_type}>>")
        return lookup[F.col("variant")][F.col("fold")]

    def measure(self, stats_df: DataFrame) -> tuple[FrequencyBand, ...]:
        """Measure the frequency bands of the rows `predict` needs, given a `by_fold` input."""
        return measure_bands(_shared_terms(self.by_fold(stats_df, F.col("fold_docs"))))

    def predict(
        self,
        terms: TermTable,
        weights: Sequence[Column],
        biases: list[list[list[list[float]]]],
        binary: bool,
    ) -> DataFrame:
        """Score every document with the models of the fold in which it is held out.

        Returns (candidate, fold, class_no, predicted) rows. Candidates are numbered by variant,
        then by model.

        Args:
            terms: rows from `by_fold`, with the bands from `measure`.
            weights: each model's per-class weights, as an expression over those rows.
            biases: indexed by variant, fold, model and class.
        """
        key_cols = self.training.key
        num_classes = len(self.training.classes)
        model_cols = {
            f"model_{i}": F.when(F.col("is_member"), w) for i, w in enumerate(weights)
        }
        matched_df = TermTable(
            _shared_terms(terms.rows).withColumns(model_cols), terms.bands
        ).match(
            self.training.rows.select(*key_cols, "fold", "class_no", TEXT_COLUMN),
            self.found_terms(binary),
            values_per_term=num_classes * len(model_cols),
            expand=lambda df: self.by_variant(df, binary),
            on=["variant", "fold", "term"],
        )
        # A null bias prevents a class with no training rows from being predicted.
        masked_biases = [
            [
                [
                    [bias if size else None for bias, size in zip(model, sizes)]
                    for model in models
                ]
                for models, sizes in zip(variant_biases, self.class_sizes)
            ]
            for variant_biases in biases
        ]
        bias = self.constant(masked_biases, "array<array<double>>")
        scores = [
            class_scores(c, num_classes, binary, bias[i])
            for i, c in enumerate(model_cols)
        ]
        scored_df = matched_df.groupBy(*key_cols, "variant", "fold", "class_no").agg(
            *scores
        )
        long_df = scored_df.select(
            "*", F.posexplode(F.array(*model_cols)).alias("model", "scores")
        )
        return long_df.select(
            (F.col("variant") * len(model_cols) + F.col("model")).alias("candidate"),
            "fold",
            "class_no",
            best_place(F.col("scores")).alias("predicted"),
        )


def _shared_terms(fold_terms_df: DataFrame) -> DataFrame:
    """Keep terms found in both the held-out and training splits; no others affect the scores."""
    return fold_terms_df.filter(
        F.col("held_out_docs").between(1, F.col("doc_count") - 1)
    )
