"""Training datasets and vocabulary fitting."""

from __future__ import annotations

import copy
import math
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cache, cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from lyricmill.functions.arrays import array_literal
from lyricmill.functions.terms import (
    squared_norm,
    term_counts,
    terms,
    ngrams_up_to,
    words,
)
from lyricmill.models.term_table import (
    COUNTS_COLUMN,
    TEXT_COLUMN,
    TermTable,
    measure_bands,
)
from lyricmill.operators.sampling import count_per_class
from lyricmill.scratch import materialize

# SQL expression for each term statistic, summed over the documents that contain the term.
_SUMS = {
    "occurrences": "occurrences",
    "mass": "weight",
    "square_mass": "weight * weight",
}
_SUMS_BY_CLASS = {"class_docs": "1D", "class_mass": "weight"}


@dataclass(frozen=True)
class TermSettings:
    """Settings that determine which terms are included in a vocabulary.

    Attributes:
        max_words: maximum n-gram length: 1 for unigrams only, 2 to include bigrams, and so on.
        max_df: maximum fraction of training documents that may contain a term.
    """

    max_words: int = 2
    max_df: float = 0.5

    def max_docs(self, examples: int) -> int:
        """Convert `max_df` to a document count for a training set of `examples` documents."""
        return math.floor(Fraction(str(self.max_df)) * examples)


DEFAULT_TERMS = TermSettings()


@cache
def counted_terms(max_words: int) -> Column:
    """Return the `term_counts` of the text column."""
    return term_counts(F.col(TEXT_COLUMN), max_words)


@cache
def distinct_terms(max_words: int) -> Column:
    """Return the distinct terms of the text column."""
    return F.array_distinct(terms(F.col(TEXT_COLUMN), max_words))


def with_term_counts(
    documents: DataFrame, settings: TermSettings = DEFAULT_TERMS
) -> DataFrame:
    """Replace the text column with term counts. Materialize the result to avoid re-tokenizing."""
    return documents.withColumn(COUNTS_COLUMN, counted_terms(settings.max_words)).drop(
        TEXT_COLUMN
    )


def extract_terms(rows: DataFrame, max_words: int, counted: bool) -> Column:
    """Return `counted_terms` or `distinct_terms`, reusing `with_term_counts` output if present."""
    if COUNTS_COLUMN in rows.columns:
        return F.col(COUNTS_COLUMN) if counted else F.col(COUNTS_COLUMN)["term"]
    return (counted_terms if counted else distinct_terms)(max_words)


class TrainingTexts:
    """Documents used to fit a vocabulary. Labels are ignored.

    Args:
        rows: the `key` columns and a non-null `cleaned_lyrics`, or `with_term_counts` output.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: Sequence[str] = ("row_id",),
        settings: TermSettings = DEFAULT_TERMS,
    ):
        self.rows = rows
        self.key = list(key)
        self.settings = settings

    @cached_property
    def size(self) -> int:
        """The number of documents."""
        return self.rows.count()

    @property
    def max_docs(self) -> int:
        """The maximum number of documents that may contain a vocabulary term."""
        return self.settings.max_docs(self.size)

    @cached_property
    def common_terms(self) -> list[str]:
        """The terms excluded from the vocabulary for occurring in more than `max_docs` documents."""
        if self.max_docs >= self.size:
            return []
        common_df = count_common_terms(
            self.rows, self.max_docs, self.settings.max_words
        )
        return [row["term"] for row in common_df.collect()]

    def dropping(self, common_terms: Iterable[str]) -> TrainingTexts:
        """Return a copy that uses the given `common_terms`, computed on a subset of the documents."""
        clone = copy.copy(self)
        clone.common_terms = list(common_terms)
        return clone

    def repartitioned(
        self, num_partitions: int, partition_col: Column
    ) -> TrainingTexts:
        """Return a copy repartitioned into `num_partitions` partitions by `partition_col`."""
        clone = copy.copy(self)
        clone.rows = self.rows.repartition(num_partitions, partition_col)
        return clone

    def tokenized(self) -> TrainingTexts:
        """Return a copy with materialized term counts, so later passes never read or shuffle text."""
        clone = copy.copy(self)
        clone.rows = materialize(with_term_counts(self.rows, self.settings), "examples")
        return clone

    def vectors(self) -> DataFrame:
        """Return the rows with their vocabulary term `counts` and the L2 norm of those (`length`).

        No join is needed, since every training term is in the vocabulary unless it is too common.
        The `all_counts` column still includes the common terms.
        """
        counts_df = self.rows.withColumn(COUNTS_COLUMN, self._terms(counted=True))
        vocab_counts = F.filter(
            COUNTS_COLUMN, lambda entry: ~entry["term"].isin(self.common_terms)
        )
        norm = F.sqrt(squared_norm(F.col("counts")))
        return counts_df.withColumn("counts", vocab_counts).withColumn("length", norm)

    def term_weights(self) -> DataFrame:
        """Return L2-normalized training vectors, as one `weight` per document and vocabulary `term`."""
        return self._weighted_postings("counts").select(*self.key, "term", "weight")

    def count_terms(
        self, statistics: Collection[str] = (), extra_aggs: Sequence[Column] = ()
    ) -> Vocabulary:
        """Aggregate the documents by term into `doc_count`, `statistics` and `extra_aggs`.

        Args:
            statistics: any of "occurrences" (total term count), "mass" (sum of the term's
                L2-normalized weights) and "square_mass" (sum of their squares). A `TrainingSet`
                also supports "class_docs" and "class_mass", which map each class containing the
                term to its document count and mass, and "balanced_mass", which is "square_mass"
                with classes smaller than the mean class size upweighted to that size.
            extra_aggs: additional aggregations over the rows that contain a term. They cannot be
                combined with per-class statistics.
        """
        requested = set(statistics)
        if requested <= {"class_docs"}:
            postings = self.rows.withColumn(
                "term", F.explode(self._terms(counted=False))
            )
        elif requested <= {"class_docs", "occurrences"}:
            postings = self.rows.select("*", F.inline(self._terms(counted=True)))
        else:
            postings = self._weighted_postings(COUNTS_COLUMN)
        stat_exprs = {
            "doc_count": "1",
            **{name: self._amounts()[name] for name in sorted(requested)},
        }
        aggs = [F.sum(F.expr(expr)).alias(name) for name, expr in stat_exprs.items()]
        if requested & _SUMS_BY_CLASS.keys():
            postings = postings.groupBy("term", "class_no").agg(*aggs)
            aggs = [
                (_collect_by_class if n in _SUMS_BY_CLASS else F.sum)(n).alias(n)
                for n in stat_exprs
            ]
        term_stats = materialize(
            postings.groupBy("term").agg(*aggs, *extra_aggs), "terms"
        )
        return Vocabulary(term_stats, self.settings.max_words, self.max_docs)

    def _amounts(self) -> dict[str, str]:
        return _SUMS | _SUMS_BY_CLASS

    def _terms(self, counted: bool) -> Column:
        return extract_terms(self.rows, self.settings.max_words, counted)

    def _weighted_postings(self, counts_col: str) -> DataFrame:
        # Use an outer generator: for an inner one, Spark infers a filter that recomputes the counts.
        postings = (
            self.vectors()
            .select("*", F.inline_outer(counts_col))
            .dropna(subset=["term"])
        )
        return postings.withColumn(
            "weight", F.col("occurrences") / F.greatest("length", F.lit(1.0))
        )


class TrainingSet(TrainingTexts):
    """Documents with a non-null `label`. Construction collects the class counts, with no size limit.

    Attributes:
        classes: the distinct labels, in ascending order.
        rows: the examples with `class_no`, the index of their label in `classes`.
    """

    def __init__(
        self,
        examples: DataFrame,
        label: str = "group_no",
        key: Sequence[str] = ("row_id",),
        settings: TermSettings = DEFAULT_TERMS,
    ):
        class_counts = sorted(count_per_class(examples, label).collect())
        self.classes = [row[label] for row in class_counts]
        self.class_sizes = [row["examples"] for row in class_counts]
        self.size = sum(self.class_sizes)
        self.label_type = examples.schema[label].dataType
        labels = array_literal(self.classes, ArrayType(self.label_type))
        class_idx = F.array_position(labels, F.col(label)) - 1
        super().__init__(
            examples.withColumn("class_no", class_idx.cast("int")), key, settings
        )

    def _amounts(self) -> dict[str, str]:
        class_weights = (
            max(self.size / (len(self.classes) * size), 1) for size in self.class_sizes
        )
        class_weights = sql_array(f"{weight}D" for weight in class_weights)
        return super()._amounts() | {
            "balanced_mass": f"weight * weight * {class_weights}[class_no]"
        }


@dataclass(frozen=True)
class Vocabulary:
    """Statistics for all training terms. Terms in at most `max_docs` documents form the vocabulary.

    Rows for common terms are retained: they are the hottest keys in any join on `term`, and a
    `TermTable` must contain them to keep them out of the shuffle.
    """

    statistics: DataFrame
    max_words: int
    max_docs: int

    @property
    def is_member(self) -> Column:
        """Whether a row of `statistics` is a vocabulary term."""
        return F.col("doc_count") <= self.max_docs

    @property
    def members(self) -> DataFrame:
        """The statistics of the vocabulary terms."""
        return self.statistics.filter(self.is_member)

    @cached_property
    def table(self) -> TermTable:
        """The (term, doc_count) lookup table, with size statistics for join planning."""
        doc_counts = self.statistics.select("term", "doc_count")
        return TermTable(doc_counts, measure_bands(doc_counts))

    def term_weights(self, documents: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return L2-normalized vectors, as one `weight` per document and vocabulary `term`."""
        matched = self.table.match(
            documents.select(*key, TEXT_COLUMN), counted_terms(self.max_words), 1
        )
        count = F.col("occurrences").cast("double")
        norm = F.sqrt(F.sum(count * count).over(Window.partitionBy(*key)))
        return matched.filter(self.is_member).select(
            *key, "term", (count / norm).alias("weight")
        )

    def term_presence(self, documents: DataFrame, key: Sequence[str]) -> DataFrame:
        """List each document's vocabulary terms and count its too-common and unseen terms."""
        texts = documents.select(*key, TEXT_COLUMN)
        matched = self.table.match(
            texts, distinct_terms(self.max_words), 1, regrouped=True
        )
        present_terms = F.collect_list(F.when(self.is_member, F.col("term")))
        return matched.groupBy(*key).agg(
            F.array_join(F.sort_array(present_terms), "|").alias("present_terms"),
            F.size(present_terms).alias("present_count"),
            F.count_if(~self.is_member).cast("int").alias("too_common_count"),
            (F.count("term") - F.count("doc_count")).cast("int").alias("unseen_count"),
        )

    def training_presence(self, training: TrainingTexts) -> DataFrame:
        """Compute `term_presence` for the `tokenized` documents this vocabulary was fitted on.

        No join is needed, since every training term is in the vocabulary unless it is too common.
        The number of common terms is less than the mean terms per document divided by `max_df`.
        """
        common_terms = (
            self.statistics.filter(~self.is_member).agg(F.collect_list("term")).scalar()
        )
        doc_terms = training.rows.select(
            *training.key, F.col(COUNTS_COLUMN)["term"].alias("found")
        )
        return doc_terms.withColumn(
            "present", F.array_except("found", common_terms)
        ).select(
            *training.key,
            F.array_join("present", "|").alias("present_terms"),
            F.size("present").alias("present_count"),
            (F.size("found") - F.size("present")).alias("too_common_count"),
            F.lit(0).alias("unseen_count"),
        )


def count_common_terms(
    documents: DataFrame,
    max_docs: int,
    max_words: int,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Return the terms in more than `max_docs` documents, with `doc_count` and any `extra_aggs`.

    An n-gram can only exceed the threshold if each of its words does. Counting unigrams first and
    then only n-grams of common words is exact and shuffles very little data. With `max_docs` at
    half the corpus, the result has fewer terms than two average documents.
    """

    def aggregate_common(terms_col: Column) -> DataFrame:
        postings = documents.withColumn("term", F.explode(F.array_distinct(terms_col)))
        doc_counts = postings.groupBy("term").agg(
            F.count("*").alias("doc_count"), *extra_aggs
        )
        return doc_counts.filter(F.col("doc_count") > max_docs)

    has_counts = COUNTS_COLUMN in documents.columns
    stored_terms = F.col(COUNTS_COLUMN)["term"]
    unigrams = (
        F.filter(stored_terms, lambda t: ~t.contains(" "))
        if has_counts
        else words(F.col(TEXT_COLUMN))
    )
    if max_words == 1:
        return aggregate_common(unigrams)
    common_words = [
        word for (word,) in aggregate_common(unigrams).select("term").collect()
    ]

    def is_common(word: Column) -> Column:
        return word.isin(common_words)

    def starts_and_ends_with_common_word(term: Column) -> Column:
        first = F.substring_index(term, " ", 1)
        last = F.substring_index(term, " ", -1)
        return is_common(first) & is_common(last)

    if has_counts:
        return aggregate_common(
            F.filter(stored_terms, starts_and_ends_with_common_word)
        )
    masked_words = F.transform(unigrams, lambda word: F.when(is_common(word), word))
    return aggregate_common(F.array_compact(ngrams_up_to(masked_words, max_words)))


def _collect_by_class(statistic: str) -> Column:
    return F.map_from_entries(F.collect_list(F.struct("class_no", statistic)))


def sql_array(exprs: Iterable[str]) -> str:
    """Build SQL for an array of doubles. Wide aggregates build much faster as SQL than as Columns."""
    return f"cast(array({', '.join(exprs)}) as array<double>)"
