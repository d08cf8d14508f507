"""Expressions for extracting model terms (words and word n-grams) and counting them per row."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from lyricmill.functions.arrays import let
from lyricmill.functions.strings import is_ascii

# A word is a maximal run of two or more letters, numbers or underscores.
WORD_PATTERN = r"[\p{L}\p{N}_]{2,}"

# Fast path for lowercase ASCII text. Java matches an explicit character list twice as fast.
_ASCII_WORD_PATTERN = f"[{string.ascii_lowercase}{string.digits}_]" * 2 + "+"


def words(text: Column) -> Column:
    """Extract the lowercase words of a text in order. Null text yields an empty array."""
    lowered = F.lower(F.coalesce(text, F.lit("")))
    ascii_words, unicode_words = (
        F.regexp_extract_all(lowered, F.lit(pattern), 0)
        for pattern in (_ASCII_WORD_PATTERN, WORD_PATTERN)
    )
    return F.when(is_ascii(text), ascii_words).otherwise(unicode_words)


def ngrams(tokens: Column, n: int) -> Column:
    """Return all space-joined n-grams of `n` tokens. An n-gram with a null token is null.

    `tokens` is evaluated several times, so pass a column or a value bound with `let`.
    """
    if n == 1:
        return tokens
    count = F.greatest(F.size(tokens) - (n - 1), F.lit(0))
    grams = F.slice(tokens, 1, count)
    for start in range(2, n + 1):
        next_tokens = F.slice(tokens, start, count)
        grams = F.zip_with(
            grams, next_tokens, lambda gram, token: F.concat(gram, F.lit(" "), token)
        )
    return grams


def ngrams_up_to(tokens: Column, max_words: int) -> Column:
    """Return the `ngrams` of every length from 1 to `max_words`."""
    lengths = range(1, max_words + 1)
    return let(
        tokens, lambda bound: F.concat(*[ngrams(bound, length) for length in lengths])
    )


def terms(text: Column, max_words: int = 2) -> Column:
    """Extract all terms of a text, including duplicates."""
    return ngrams_up_to(words(text), max_words)


def words_in_term(term: Column) -> Column:
    """Count the words in a term: 1 for a unigram, 2 for a bigram, and so on."""
    return F.octet_length(term) - F.octet_length(F.replace(term, F.lit(" "))) + 1


def term_counts(text: Column, max_words: int = 2) -> Column:
    """Return term frequencies as an array of (term, occurrences), in code-point order.

    Run-length encoding the sorted array keeps the computation within the row. Exploding and
    grouping the terms would shuffle many times the size of the text.
    """

    def run_length_encode(sorted_terms: Column) -> Column:
        def get_run_end(term: Column, index: Column) -> Column:
            next_index = index + 1
            return F.when(~term.eqNullSafe(F.get(sorted_terms, next_index)), next_index)

        def build_counts(run_ends: Column) -> Column:
            return F.transform(
                run_ends,
                lambda end, i: F.struct(
                    F.element_at(sorted_terms, end).alias("term"),
                    (end - F.coalesce(F.get(run_ends, i - 1), F.lit(0))).alias(
                        "occurrences"
                    ),
                ),
            )

        return let(
            F.array_compact(F.transform(sorted_terms, get_run_end)), build_counts
        )

    return let(F.sort_array(terms(text, max_words)), run_length_encode)


def squared_norm(counts: Column) -> Column:
    """Return the squared L2 norm of the occurrences in a `term_counts` array."""
    return F.aggregate(
        counts["occurrences"], F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
