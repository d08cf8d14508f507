"""Naive Bayes with uniform priors, using the two event models of McCallum and Nigam (1998).

Both need one sufficient statistic (the `evidence`) per observed term-class pair, and one total per
class over the vocabulary. All terms unseen in a class share one weight, so model size grows with
the number of observed pairs rather than with terms times classes. The formulas are column
expressions so that cross-validation can apply them to many folds in one table.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lyricmill.functions.arrays import array_literal
from lyricmill.models.classifier import Scorer
from lyricmill.models.vocabulary import TrainingSet, Vocabulary

# The third of the eight values in the `tune_bernoulli_alpha` grid, rounded to five decimals.
DEFAULT_SMOOTHING = 0.02864


@dataclass(frozen=True)
class NaiveBayes(ABC):
    """Base class for the event models. `alpha` is the additive smoothing parameter."""

    alpha: float = DEFAULT_SMOOTHING

    evidence: ClassVar[str]
    binary: ClassVar[bool]

    def __post_init__(self) -> None:
        if self.alpha <= 0:
            raise ValueError("alpha must be positive")

    @property
    def statistics(self) -> tuple[str, ...]:
        """The required term statistics, which is only the `evidence` column."""
        return (self.evidence,)

    @abstractmethod
    def summand(self, evidence: Column, class_size: Column) -> Column:
        """Return a vocabulary term's contribution to the class total."""

    @abstractmethod
    def unseen_summand(self, class_size: int) -> float:
        """Return the `summand` of a term that is unseen in the class."""

    @abstractmethod
    def scale(self, total: float, class_size: int, vocabulary_size: int) -> float:
        """Return the normalization constant for a class."""

    @abstractmethod
    def odds(self, evidence: Column | float, scale: Column | float) -> Column | float:
        """Return the smoothed probability or odds whose logarithm is the term's weight."""

    @abstractmethod
    def bias(self, total: float) -> float:
        """Return the class score for a document with no vocabulary terms."""

    def weights(self, evidence: Column, scales: Column) -> Column:
        """Compute a term's per-class weights from arrays indexed by class."""
        return F.zip_with(
            evidence, scales, lambda count, scale: F.log(self.odds(count, scale))
        )

    def add_weights(
        self,
        stats_df: DataFrame,
        name: str,
        training: TrainingSet,
        vocabulary: Vocabulary,
    ) -> tuple[DataFrame, Scorer]:
        """Add column `name`, mapping each class a term occurs in to its offset from `unseen`."""
        sizes = training.class_sizes
        vocab_size, totals = self._totals(vocabulary, sizes)
        scales = [
            self.scale(total, size, vocab_size) for total, size in zip(totals, sizes)
        ]
        unseen = (
            [math.log(self.odds(0.0, scale)) for scale in scales]
            if all(scales)
            else None
        )

        def compute_offset(class_index: Column, count: Column) -> Column:
            scale = array_literal(scales, "array<double>")[class_index]
            return F.log(self.odds(count, scale) / self.odds(0.0, scale))

        scorer = Scorer([self.bias(total) for total in totals], self.binary, unseen)
        offsets = F.when(
            vocabulary.is_member, F.transform_values(self.evidence, compute_offset)
        )
        return stats_df.withColumn(name, offsets), scorer

    def _totals(
        self, vocabulary: Vocabulary, class_sizes: list[int]
    ) -> tuple[int, list[float]]:
        """Return the vocabulary size and the per-class totals over the vocabulary."""
        class_size = array_literal(class_sizes, "array<bigint>")[F.col("class_no")]
        pairs_df = vocabulary.members.select(F.posexplode(self.evidence))
        pairs_df = pairs_df.toDF("at", "class_no", "seen")
        class_stats = pairs_df.groupBy("class_no").agg(
            F.count_if(F.col("at") == 0).alias("first_of"),
            F.count("*").alias("terms"),
            F.sum(self.summand(F.col("seen"), class_size)).alias("total"),
        )
        class_stats = class_stats.collect()
        vocab_size = sum(row.first_of for row in class_stats)
        totals = [vocab_size * self.unseen_summand(size) for size in class_sizes]
        for row in class_stats:
            unseen_total = (vocab_size - row.terms) * self.unseen_summand(
                class_sizes[row.class_no]
            )
            totals[row.class_no] = row.total + unseen_total
        return vocab_size, totals


class Multinomial(NaiveBayes):
    """Multinomial event model over L2-normalized term frequencies.

    Each weight is the log probability of a term given the class.
    """

    evidence = "class_mass"
    binary = False

    def summand(self, evidence: Column, class_size: Column) -> Column:
        return evidence

    def unseen_summand(self, class_size: int) -> float:
        return 0.0

    def scale(self, total: float, class_size: int, vocabulary_size: int) -> float:
        return total + self.alpha * vocabulary_size

    def odds(self, evidence: Column | float, scale: Column | float) -> Column | float:
        return (evidence + self.alpha) / scale

    def bias(self, total: float) -> float:
        return 0.0


class Bernoulli(NaiveBayes):
    """Bernoulli event model, in which both present and absent terms affect the score.

    The bias is the log probability that every term is absent. Each present term adds its log odds
    as a correction, so scoring never has to iterate over the absent terms.
    """

    evidence = "class_docs"
    binary = True

    def summand(self, evidence: Column, class_size: Column) -> Column:
        return F.log1p(-(evidence + self.alpha) / (class_size + 2 * self.alpha))

    def unseen_summand(self, class_size: int) -> float:
        return math.log1p(-self.alpha / (class_size + 2 * self.alpha))

    def scale(self, total: float, class_size: int, vocabulary_size: int) -> float:
        return class_size + self.alpha

    def odds(self, evidence: Column | float, scale: Column | float) -> Column | float:
        return (evidence + self.alpha) / (scale - evidence)

    def bias(self, total: float) -> float:
        return total
