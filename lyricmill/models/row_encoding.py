"""Vectorized encoding of texts as sparse unit vectors for the linear model.

Spark interprets a lambda once per array element. To avoid that cost, each distinct term in a batch
is built and looked up once, and the remaining work is arithmetic on integer codes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lyricmill.functions.terms import words
from lyricmill.models.term_table import COUNTS_COLUMN, TEXT_COLUMN
from lyricmill.models.vocabulary import TrainingTexts

_VECTOR_SCHEMA = (
    "slots array<int>, values array<double>,"
    " others array<struct<term: string, value: double>>, stiffness double"
)
# Split batches at row boundaries after about this many words or terms to bound worker memory.
_PIECE_ENTRIES = 2**18

# The distinct terms, then COO arrays (row index, term code, count) sorted by row and term.
_Counts = tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]


def encode_rows(
    training: TrainingTexts, numbered: pa.Array, *passthrough_cols: Column | str
) -> DataFrame:
    """Return each training text's `passthrough_cols` and its unit vector, split into two parts.

    `slots` and `values` hold the terms in `numbered`, by their index in that array. `others` holds
    the remaining vocabulary terms by name, and `stiffness` is the sum of their squared values.
    """
    df = training.rows
    max_words = training.settings.max_words
    has_counts = COUNTS_COLUMN in df.columns
    common_terms = pa.array(training.common_terms, pa.string())
    indexed_terms_bc = df.sparkSession.sparkContext.broadcast(numbered)
    schema = StructType(
        [*df.select(*passthrough_cols).schema, *StructType.fromDDL(_VECTOR_SCHEMA)]
    )
    column_names = schema.names

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _pieces(batches):
            *passthrough_arrays, inputs = chunk.columns
            counts = (
                _read_counts(inputs) if has_counts else _count_ngrams(inputs, max_words)
            )
            vectors = _unit_vectors(
                counts, len(chunk), common_terms, indexed_terms_bc.value
            )
            yield pa.record_batch(passthrough_arrays + vectors, column_names)

    input_col = F.col(COUNTS_COLUMN) if has_counts else words(F.col(TEXT_COLUMN))
    return df.select(*passthrough_cols, input_col.alias("found")).mapInArrow(
        encode_batches, schema
    )


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ends = np.cumsum(batch["found"].value_lengths().fill_null(0).to_numpy())
        _, starts, sizes = np.unique(
            ends // _PIECE_ENTRIES, return_index=True, return_counts=True
        )
        yield from map(batch.slice, starts, sizes)


def _read_counts(counts: pa.ListArray) -> _Counts:
    terms, occurrences = counts.flatten().flatten()
    terms = terms.dictionary_encode()
    row_ids = counts.value_parent_indices().to_numpy()
    return terms.dictionary, row_ids, terms.indices.to_numpy(), occurrences.to_numpy()


def _count_ngrams(texts: pa.ListArray, max_words: int) -> _Counts:
    """Count the n-grams in tokenized texts, equivalent to `term_counts`."""
    row_ids = texts.value_parent_indices().to_numpy().astype(np.int64)
    tokens = texts.flatten().cast(pa.large_string()).dictionary_encode()
    unigrams = tokens.dictionary
    token_ids = tokens.indices.to_numpy().astype(np.int64)
    separator = pa.scalar(" ", unigrams.type)
    starts = np.arange(len(row_ids))
    ngram_ids = token_ids
    terms = [unigrams]
    term_row_ids = [row_ids]
    codes = [token_ids]
    is_last_token = np.diff(row_ids, append=-1) != 0
    for offset in range(1, max_words):
        has_next = ~is_last_token[starts + offset - 1]
        starts = starts[has_next]
        ngrams = pa.array(
            ngram_ids[has_next] * len(unigrams) + token_ids[starts + offset]
        ).dictionary_encode()
        prefix_ids, suffix_ids = np.divmod(
            ngrams.dictionary.to_numpy(), max(len(unigrams), 1)
        )
        ngram_ids = ngrams.indices.to_numpy().astype(np.int64)
        term_row_ids.append(row_ids[starts])
        codes.append(ngram_ids + sum(map(len, terms)))
        terms.append(
            pc.binary_join_element_wise(
                terms[-1].take(prefix_ids), unigrams.take(suffix_ids), separator
            )
        )

    terms = pa.concat_arrays(terms)
    order = pc.sort_indices(terms).to_numpy()
    ranks = np.empty(len(terms), np.int64)
    ranks[order] = np.arange(len(terms))
    pairs = np.concatenate(term_row_ids) << 32 | ranks[np.concatenate(codes)]
    pairs, occurrences = np.unique(pairs, return_counts=True)
    return (
        terms.take(order).cast(pa.string()),
        pairs >> 32,
        pairs & 2**32 - 1,
        occurrences,
    )


def _unit_vectors(
    counts: _Counts, size: int, common_terms: pa.Array, numbered: pa.Array
) -> list:
    """Build the `_VECTOR_SCHEMA` columns for `size` texts, excluding `common_terms`."""
    terms, row_ids, codes, occurrences = counts
    in_vocab = ~pc.is_in(terms, value_set=common_terms).to_numpy(zero_copy_only=False)[
        codes
    ]
    row_ids, codes, values = (
        row_ids[in_vocab],
        codes[in_vocab],
        occurrences[in_vocab].astype(float),
    )
    values /= np.sqrt(np.bincount(row_ids, values * values, size))[row_ids]
    slots = pc.index_in(terms, value_set=numbered).fill_null(-1).to_numpy()[codes]
    indexed = np.flatnonzero(slots >= 0)
    unindexed = np.flatnonzero(slots < 0)

    def group_by_row(
        positions: np.ndarray, entries: pa.Array | np.ndarray
    ) -> pa.ListArray:
        offsets = np.searchsorted(row_ids[positions], np.arange(size + 1)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, entries)

    others = pa.StructArray.from_arrays(
        [terms.take(codes[unindexed]), values[unindexed]], ["term", "value"]
    )
    return [
        group_by_row(indexed, slots[indexed]),
        group_by_row(indexed, values[indexed]),
        group_by_row(unindexed, others),
        pa.array(
            np.bincount(row_ids[unindexed], values[unindexed] ** 2, size), pa.float64()
        ),
    ]
