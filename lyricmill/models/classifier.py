"""Classifier training, persistence and inference.

Naive Bayes and the linear model both score a class as a bias plus a sum over the document's terms.
They therefore share one table with a row per term, and one join can apply any number of them.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field, replace
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StructType

from lyricmill.functions.arrays import array_literal
from lyricmill.functions.choices import best_place, majority
from lyricmill.locations import Location
from lyricmill.models.term_table import (
    COUNTS_COLUMN,
    TEXT_COLUMN,
    FrequencyBand,
    TermTable,
)
from lyricmill.models.vocabulary import (
    TrainingSet,
    Vocabulary,
    sql_array,
    extract_terms,
)
from lyricmill.session import run_concurrently
from lyricmill.sources.outputs import Output

# Up to this many classes, each class gets its own aggregate expression in generated code.
CLASSES_SIDE_BY_SIDE = 64


@dataclass(frozen=True)
class Scorer:
    """A classifier's scoring parameters, other than its column of term weights.

    Attributes:
        bias: per-class score for a document with no vocabulary terms.
        binary: whether to use term presence instead of L2-normalized term frequency.
        unseen: per-class default weight, if all terms unseen in a class share one. The weight
            column is then a sparse map from each class a term occurs in to its offset from
            that default.
    """

    bias: list[float]
    binary: bool = False
    unseen: list[float] | None = None


class Estimator(Protocol):
    """Interface for algorithms that learn term weights."""

    @property
    def statistics(self) -> tuple[str, ...]:
        """The names of the statistics required from `TrainingSet.count_terms`."""

    def add_weights(
        self, table: DataFrame, name: str, training: TrainingSet, vocabulary: Vocabulary
    ) -> tuple[DataFrame, Scorer]:
        """Add per-class weights to the term statistics as column `name`."""


@dataclass(frozen=True)
class Classifiers:
    """One or more fitted classifiers that share the same classes and vocabulary.

    Attributes:
        weights: one column per classifier, indexed by class; null for out-of-vocabulary terms.
        notes: JSON metadata saved with the classifiers, such as preprocessing settings.
    """

    classes: list
    label_type: str
    max_words: int
    scorers: dict[str, Scorer]
    weights: TermTable
    notes: dict = field(default_factory=dict)

    @classmethod
    def fit(
        cls, training: TrainingSet, estimators: Mapping[str, Estimator]
    ) -> Classifiers:
        """Fit the named estimators, computing the term statistics once for all of them."""
        stat_names = {
            name for estimator in estimators.values() for name in estimator.statistics
        }
        vocabulary = training.count_terms(stat_names)

        def train() -> tuple[DataFrame, dict[str, Scorer]]:
            table, scorers = vocabulary.statistics, {}
            for name, estimator in estimators.items():
                table, scorers[name] = estimator.add_weights(
                    table, name, training, vocabulary
                )
            return table, scorers

        fitted, _ = run_concurrently(
            training.rows.sparkSession, train, lambda: vocabulary.table
        )
        return cls.assemble(training, vocabulary, *fitted)

    @classmethod
    def assemble(
        cls,
        training: TrainingSet,
        vocabulary: Vocabulary,
        table: DataFrame,
        scorers: dict[str, Scorer],
    ) -> Classifiers:
        """Build classifiers from term statistics that have one weight column per scorer.

        Training-only aggregates are dropped so that they are neither joined nor saved.
        """
        columns = [
            F.when(vocabulary.is_member, F.col(name)).alias(name) for name in scorers
        ]
        weights = TermTable(
            table.select("term", "doc_count", *columns), vocabulary.table.bands
        )
        label_type = training.label_type.simpleString()
        return cls(training.classes, label_type, vocabulary.max_words, scorers, weights)

    @classmethod
    def load(cls, output: Output) -> Classifiers:
        """Load the classifiers most recently saved to `output`."""
        path = output.current()
        metadata = json.loads(Location(output.spark, f"{path}/model.json").read_text())
        schema = StructType.fromJson(metadata["schema"])
        weights_df = output.spark.read.schema(schema).parquet(f"{path}/terms")
        return cls(
            metadata["classes"],
            metadata["label_type"],
            metadata["max_words"],
            {name: Scorer(**params) for name, params in metadata["scorers"].items()},
            TermTable(
                weights_df, tuple(FrequencyBand(*band) for band in metadata["bands"])
            ),
            metadata.get("notes", {}),
        )

    def save(self, output: Output, **notes: object) -> Classifiers:
        """Publish the classifiers with their vocabulary and notes, and return the saved copy."""
        metadata = {
            "classes": self.classes,
            "label_type": self.label_type,
            "max_words": self.max_words,
            "scorers": {name: asdict(scorer) for name, scorer in self.scorers.items()},
            "schema": self.weights.rows.schema.jsonValue(),
            "bands": self.weights.bands,
            "notes": self.notes | notes,
        }

        def write(path: str) -> None:
            self.weights.rows.write.parquet(f"{path}/terms")
            Location(output.spark, f"{path}/model.json").write_text(
                json.dumps(metadata)
            )

        output.publish(write)
        return self.load(output)

    def only(self, name: str) -> Classifiers:
        """Return a copy that contains only the named classifier."""
        weights = TermTable(
            self.weights.rows.select("term", "doc_count", name), self.weights.bands
        )
        return replace(self, scorers={name: self.scorers[name]}, weights=weights)

    def score(self, documents: DataFrame) -> DataFrame:
        """Replace `cleaned_lyrics` with one array of class scores per classifier.

        The other columns are passed through and together must uniquely identify a document.
        """
        key_cols = documents.drop(TEXT_COLUMN, COUNTS_COLUMN).columns
        needs_counts = not all(scorer.binary for scorer in self.scorers.values())
        terms = extract_terms(documents, self.max_words, needs_counts)
        matched_df = self.weights.match(
            documents, terms, len(self.classes) * len(self.scorers)
        )
        return matched_df.groupBy(key_cols).agg(*map(self._scores, self.scorers))

    def all_weights(self, name: str) -> Column:
        """Return a term's dense per-class weights as an expression over the `weights` table."""
        offsets = F.col(name)
        return F.transform(
            self.unseen(name), lambda base, k: base + F.nvl(offsets[k], F.lit(0))
        )

    def unseen(self, name: str) -> Column:
        """Return a classifier's `Scorer.unseen` as an array literal, defaulting to zeros."""
        return array_literal(
            self.scorers[name].unseen or [0] * len(self.classes), "array<double>"
        )

    def predict(self, documents: DataFrame) -> DataFrame:
        """Like `score`, but return a (predicted, score) struct per classifier."""

        def to_prediction(scores: Column) -> Column:
            predicted = self.label(best_place(scores))
            return F.struct(
                predicted.alias("predicted"), F.array_max(scores).alias("score")
            )

        predictions = {name: to_prediction(F.col(name)) for name in self.scorers}
        return self.score(documents).withColumns(predictions)

    def vote(self, documents: DataFrame) -> DataFrame:
        """Like `score`, but return each classifier's predicted label and their majority `vote`."""
        predictions = {
            name: self.label(best_place(F.col(name))) for name in self.scorers
        }
        predictions_df = self.score(documents).withColumns(predictions)
        return predictions_df.withColumn("vote", majority(F.array(*self.scorers)))

    def label(self, place: Column) -> Column:
        """Return the class label for a 0-based index into a score or weight array."""
        return F.get(array_literal(self.classes, f"array<{self.label_type}>"), place)

    def _scores(self, name: str) -> Column:
        scorer = self.scorers[name]
        bias = array_literal(scorer.bias, "array<double>")
        is_sparse = isinstance(self.weights.rows.schema[name].dataType, MapType)
        unseen = self.unseen(name) if is_sparse else None
        return class_scores(name, len(self.classes), scorer.binary, bias, unseen)


def class_scores(
    weights: str, classes: int, binary: bool, bias: Column, unseen: Column | None = None
) -> Column:
    """Aggregate a document's matched terms into an array of class scores, aliased to `weights`.

    The weight column is an array indexed by class or, if `unseen` is given, a sparse map of
    offsets from those default weights.
    """
    tf_sql = f"if({weights} is null, null, {'1D' if binary else 'double(occurrences)'})"
    if classes <= CLASSES_SIDE_BY_SIDE:
        sums = F.expr(
            sql_array(f"nvl(sum({tf_sql} * {weights}[{k}]), 0)" for k in range(classes))
        )
    else:
        all_indices = F.sequence(F.lit(0), F.lit(classes - 1))
        indices = F.map_keys(weights) if unseen is not None else all_indices
        values = F.map_values(weights) if unseen is not None else F.col(weights)
        scaled = F.transform(values, lambda value: value * F.expr(tf_sql))
        sums = _sum_by_index(F.when(F.isnotnull(weights), indices), scaled, classes)
    if unseen is not None:
        total_tf = F.expr(f"sum({tf_sql})")
        sums = F.zip_with(sums, unseen, lambda offset, base: offset + base * total_tf)
    norm = F.lit(1.0) if binary else F.expr(f"sqrt(sum({tf_sql} * {tf_sql}))")
    scores = F.zip_with(
        bias, sums, lambda intercept, dot: intercept + F.nvl(dot / norm, F.lit(0))
    )
    return scores.alias(weights)


def _sum_by_index(indices: Column, values: Column, width: int) -> Column:
    """Sum sparse vectors, given as index and value arrays, into a dense array of length `width`."""

    @F.arrow_udf("array<double>")
    def scatter_add(indices: pa.Array, values: pa.Array) -> pa.Array:
        bins = (
            indices.value_parent_indices().to_numpy() * width
            + indices.flatten().to_numpy()
        )
        sums = np.bincount(
            bins, values.flatten().to_numpy(), len(indices) * width
        ).astype(float)
        return pa.ListArray.from_arrays(
            np.arange(len(indices) + 1, dtype=np.int32) * width, sums
        )

    return scatter_add(
        F.flatten(F.collect_list(indices)), F.flatten(F.collect_list(values))
    )
