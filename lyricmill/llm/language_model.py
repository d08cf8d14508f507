"""Score a corpus with a distributed, unpruned n-gram model that need not fit on one machine.

1. Texts are tokenized into blocks of token IDs, which are materialized once.
2. Each block sends its distinct n-grams, with their training counts, to shards by hash range.
3. Each shard sums the counts and returns to every block the totals for its n-grams; see
   `count_totals`.
4. Each block uses the totals to build the part of the `BackoffAutomaton` reachable from its texts,
   then traverses it to score them.

A frequent n-gram is shuffled only once per block, which avoids skew across shards. Words are
identified by 63-bit hashes and higher-order n-grams by 56-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lyricmill.llm.backoff import BackoffAutomaton, NgramTree
from lyricmill.llm.blocks import combine_hashes, releasing_memory, rebatch_by_size
from lyricmill.llm.count_totals import (
    REQUEST_SCHEMA,
    Hop,
    answer_requests,
    read_totals,
    plan_route,
)
from lyricmill.llm.documents import select_document_texts
from lyricmill.llm.packed_numbers import pack, pack_ascending, unpack, unpack_ascending
from lyricmill.operators.partitioning import estimate_partition_count
from lyricmill.scratch import new_scratch_path
from lyricmill.session import get_target_partitions
from lyricmill.sources.buckets import BucketLayout

_BLOCK_BYTES = 10 * 2**20
_SPLIT_BYTES = 2**19
_SOURCE_BYTES_PER_BUCKET = 64 * 2**20
_NGRAMS_PER_SHARD = 3_000_000
_PSEUDO_COUNT = 0.5

# Only unigram keys are odd. The lowest byte of all other keys is zero.
_WORD_BIT = np.uint64(1)
_NGRAM_BITS = ~np.uint64(0xFF)

_BLOCK_SCHEMA = (
    "block bigint, size bigint, train_tokens bigint, doc_ids array<bigint>, learns array<boolean>,"
    " vocabulary binary, tokens binary"
)
_SCORE_SCHEMA = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint,"
    " base_score double, score double"
)


def score_documents(
    documents: DataFrame,
    learns: Column | bool = True,
    order: int = 3,
    prior: float = 16.0,
    max_fan_out: int = 4096,
) -> DataFrame:
    """Train an n-gram model on the documents where `learns` is true, then score all documents.

    Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token, so a
    null or blank text has one token. Documents where `learns` is null are held out. Duplicate texts
    are counted each time. Rows with a null `doc_id` are dropped, the rest are deduplicated by
    `doc_id`, and other columns are read only by `learns`. With no training data, every token maps
    to the single unknown word and both scores are 0.

    Args:
        max_fan_out: Maximum number of rows a block's n-grams are split into at each hop on the
            route to the shards. This does not affect the result.

    Returns:
        One row per document with `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in
        training), `train_tokens` (corpus-wide), and two log10 probabilities of the text:
        `base_score`, from a unigram model with add-0.5 smoothing, and `score`, from the n-gram
        model that backs off to it.
    """
    spark = documents.sparkSession
    texts_df = select_document_texts(
        documents, F.coalesce(F.lit(learns), F.lit(False)).alias("learns")
    )
    layout = BucketLayout(
        _BLOCK_SCHEMA,
        "block",
        estimate_partition_count(texts_df, _SOURCE_BYTES_PER_BUCKET),
    )
    path = new_scratch_path(spark, "token-blocks")
    blocks_df = layout.store(
        texts_df.mapInArrow(_tokenize_batches, _BLOCK_SCHEMA), path, in_place=True
    )
    total_tokens, train_tokens = (
        blocks_df.agg(F.sum("size"), F.sum("train_tokens")).fillna(0).first()
    )

    num_shards = max(
        get_target_partitions(spark),
        math.ceil(total_tokens * order / _NGRAMS_PER_SHARD),
    )
    first_hop, *remaining_hops = plan_route(num_shards, max_fan_out)
    requests_df = blocks_df.mapInArrow(
        partial(_request_counts, order=order, hop=first_hop), REQUEST_SCHEMA
    )
    responses_df, vocab_size = answer_requests(requests_df, remaining_hops)

    sorted_totals = F.array_sort(F.collect_list(F.struct("receiver", "totals")))[
        "totals"
    ]
    responses_df = responses_df.withColumnRenamed("asker", "block")
    responses_by_block = responses_df.repartition(layout.buckets, "block").groupBy(
        "block"
    )
    blocks_with_totals_df = blocks_df.join(
        responses_by_block.agg(sorted_totals.alias("totals")).hint("merge"), "block"
    )
    score_partition = partial(
        _score_blocks, order=order, prior=prior, tokens=train_tokens, words=vocab_size
    )
    return blocks_with_totals_df.mapInArrow(score_partition, _SCORE_SCHEMA)


class _Block:
    """A decoded token block and its n-gram tree."""

    def __init__(self, row: dict, order: int):
        self.tokens = unpack(row["tokens"], np.int32)
        self.offsets = np.append(0, np.flatnonzero(self.tokens == self.tokens[-1]) + 1)
        train_mask = np.repeat(row["learns"], np.diff(self.offsets))
        self.tree = NgramTree.of(self.tokens, train_mask, order)
        self._vocabulary = unpack_ascending(row["vocabulary"])

    def keys(self) -> np.ndarray:
        """Return the n-gram hash of each non-root node. Hashes are consistent across blocks."""
        keys = np.zeros(len(self.tree.arcs), np.uint64)
        keys[1 : self.tree.words + 1] = self._vocabulary
        for nodes, parents, word_ids in self.tree.longer_ngrams():
            keys[nodes] = (
                combine_hashes(keys[parents], self._vocabulary[word_ids]) & _NGRAM_BITS
            )
        return keys[1:]

    def counted_keys(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted keys and their counts in this block's training texts."""
        keys = self.keys()
        counts = self.tree.counts[1:][np.argsort(keys)]
        keys.sort()
        return keys, counts

    def per_node(self, packed_totals: list[bytes]) -> np.ndarray:
        """Decode the totals returned by the shards and reorder them from key to node order."""
        key_order = np.argsort(self.keys())
        counts = np.zeros(len(self.tree.arcs), np.int64)
        counts[1:][key_order] = read_totals(packed_totals)
        return counts

    def per_document(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token values by document."""
        return np.add.reduceat(values, self.offsets[:-1])


@releasing_memory
def _tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block_index, texts in enumerate(rebatch_by_size(batches, "text", _BLOCK_BYTES)):
        yield _build_token_block(
            TaskContext.get().partitionId() << 32 | block_index, texts
        )


def _build_token_block(block_id: int, texts: pa.RecordBatch) -> pa.RecordBatch:
    chunks = rebatch_by_size([texts], "text", _SPLIT_BYTES)
    word_lists = pa.chunked_array(
        _split_words(chunk["text"].cast(pa.string())) for chunk in chunks
    )
    words = (
        pc.list_flatten(word_lists)
        .cast(pa.binary())
        .dictionary_encode()
        .combine_chunks()
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.dictionary.to_pylist()), np.uint64
    )
    vocabulary, word_ids = np.unique(hashes | _WORD_BIT, return_inverse=True)
    block = {
        "block": block_id,
        "size": len(words),
        "train_tokens": pc.sum(
            pc.list_value_length(word_lists).filter(texts["learns"])
        ).as_py()
        or 0,
        "doc_ids": texts["doc_id"].to_pylist(),
        "learns": texts["learns"].to_pylist(),
        "vocabulary": pack_ascending(vocabulary),
        "tokens": pack(word_ids.astype(np.int32)[words.indices.to_numpy()]),
    }
    return pa.RecordBatch.from_pylist([block])


def _split_words(texts: pa.Array) -> pa.ListArray:
    # A trailing space produces an empty last word, which serves as the end token.
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    terminated = pc.binary_join_element_wise(
        trimmed, "", pc.if_else(pc.equal(trimmed, ""), "", " ")
    )
    return pc.ascii_split_whitespace(terminated)


@releasing_memory
def _request_counts(
    batches: Iterator[pa.RecordBatch], order: int, hop: Hop
) -> Iterator[pa.RecordBatch]:
    for row in _iter_rows(batches):
        yield hop.ask(row["block"], *_Block(row, order).counted_keys())


@releasing_memory
def _score_blocks(
    batches: Iterator[pa.RecordBatch], **model
) -> Iterator[pa.RecordBatch]:
    for row in _iter_rows(batches):
        yield _scores(row, **model)


def _scores(
    row: dict, order: int, prior: float, tokens: int, words: int
) -> pa.RecordBatch:
    block = _Block(row, order)
    counts = block.per_node(row["totals"])
    unigram_counts = counts[1 : block.tree.words + 1]
    unigram_probs = (unigram_counts + _PSEUDO_COUNT) / (
        tokens + _PSEUDO_COUNT * (words + 1)
    )
    log_probs = BackoffAutomaton.build(
        block.tree, counts, unigram_probs, prior
    ).traverse(block.tokens)
    return pa.record_batch(
        {
            "doc_id": row["doc_ids"],
            "held_out": np.logical_not(row["learns"]),
            "n_tokens": np.diff(block.offsets),
            "n_known": block.per_document(np.minimum(unigram_counts, 1)[block.tokens]),
            "train_tokens": np.full(len(row["doc_ids"]), tokens),
            "base_score": block.per_document(np.log10(unigram_probs)[block.tokens]),
            "score": block.per_document(log_probs),
        }
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row_index in range(batch.num_rows):
            yield from batch.slice(row_index, 1).to_pylist()
