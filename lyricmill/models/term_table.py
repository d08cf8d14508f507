"""Join document terms to a lookup table with one row per term."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lyricmill.operators import joins
from lyricmill.operators.partitioning import repartition_evenly

# Column containing the document text.
TEXT_COLUMN = "cleaned_lyrics"
# Column of precomputed `term_counts`, which may replace the text column.
COUNTS_COLUMN = "all_counts"

_ROW_OVERHEAD_BYTES = 64
_VALUE_BYTES = 8


class FrequencyBand(NamedTuple):
    """Size statistics for terms with a document frequency in [min_docs, 2 * min_docs)."""

    min_docs: int
    terms: int
    text_bytes: int


def measure_bands(df: DataFrame) -> tuple[FrequencyBand, ...]:
    """Measure a (term, doc_count) table in power-of-two `doc_count` bands, in descending order."""
    log2_doc_count = F.length(F.bin("doc_count")) - 1
    sizes = (
        df.groupBy(log2_doc_count)
        .agg(F.count("*"), F.sum(F.octet_length("term")))
        .collect()
    )
    return tuple(
        sorted(
            (FrequencyBand(2**exponent, *size) for exponent, *size in sizes),
            reverse=True,
        )
    )


@dataclass(frozen=True)
class TermTable:
    """A (term, doc_count, ...) lookup table with size statistics for join planning."""

    rows: DataFrame
    bands: tuple[FrequencyBand, ...]

    def terms_from(self, min_docs: int) -> int:
        """Count the terms that occur in at least `min_docs` documents (must be a power of two)."""
        return sum(band.terms for band in self.bands if band.min_docs >= min_docs)

    def postings(self) -> int:
        """Estimate the sum of `doc_count`. The result is a lower bound within a factor of two."""
        return sum(band.terms * band.min_docs for band in self.bands)

    def frequent_from(self, values_per_term: int, max_terms: int | None = None) -> int:
        """Return the lowest `doc_count` cutoff whose terms fit in one broadcast, or 1 if all fit."""
        row_bytes = _ROW_OVERHEAD_BYTES + values_per_term * _VALUE_BYTES
        num_terms = total_bytes = 0
        for band in self.bands:
            num_terms += band.terms
            total_bytes += band.terms * row_bytes + band.text_bytes
            if total_bytes > joins.BROADCAST_BYTES or (
                max_terms is not None and num_terms > max_terms
            ):
                return 2 * band.min_docs
        return 1

    def match(
        self,
        documents: DataFrame,
        terms_col: Column,
        values_per_term: int,
        expand: Callable[[DataFrame], DataFrame] | None = None,
        on: Sequence[str] = ("term",),
        regrouped: bool = False,
    ) -> DataFrame:
        """Left-join document terms to this table. A document with no terms gets a null term.

        The whole table is broadcast if it fits. Otherwise only the frequent terms are broadcast:
        they are the hot keys and make up most of any text, so only rare terms need a shuffle. If
        duplicate documents skew a rare term, adaptive query execution splits that join partition.

        Args:
            documents: `cleaned_lyrics` plus the pass-through columns that identify a document.
            terms_col: a document's distinct terms, as strings or as structs with a `term` field.
            values_per_term: number of numeric values that will be read from each row of this table.
            expand: transformation applied to the documents after the `found` column is added.
            regrouped: whether the caller will group the result by document. If so, the result is
                partitioned by document. The texts are shuffled instead of their terms, which are
                several times larger, and are tokenized again if there are rare terms to look up.
        """
        on = list(on)
        key_cols = documents.drop(TEXT_COLUMN, COUNTS_COLUMN).columns
        if regrouped:
            documents = repartition_evenly(documents, *key_cols, regrouped=True)
        tokenized = documents.select(*key_cols, terms_col.alias("found"))

        def explode_terms(df: DataFrame) -> DataFrame:
            is_string_array = df.schema["found"].dataType.elementType == StringType()
            exploded = (
                F.explode_outer("found").alias("term")
                if is_string_array
                else F.inline_outer("found")
            )
            return (expand(df) if expand else df).select("*", exploded).drop("found")

        cutoff = self.frequent_from(values_per_term)
        if cutoff == 1:
            return explode_terms(tokenized).join(F.broadcast(self.rows), on, "left")

        # Both branches reuse the same exchange, so the upstream plan is computed only once.
        all_terms = explode_terms(
            tokenized if regrouped else repartition_evenly(tokenized, *key_cols)
        )
        doc_count = F.col("doc_count")
        term = F.col("term")
        frequent_terms = F.broadcast(self.rows.filter(doc_count >= cutoff))
        broadcast_joined = all_terms.join(frequent_terms, on, "left")
        resolved = broadcast_joined.filter(doc_count.isNotNull() | term.isNull())
        unmatched = all_terms.filter(term.isNotNull()).join(
            frequent_terms, on, "left_anti"
        )
        rare_terms = self.rows.filter(doc_count < cutoff).hint("merge")
        merge_joined = unmatched.join(rare_terms, on, "left")
        if regrouped:
            merge_joined = repartition_evenly(merge_joined, *key_cols, regrouped=True)
        return resolved.unionByName(merge_joined)
