"""Near-duplicate detection using 64-bit SimHash fingerprints and pigeonhole blocking.

Two fingerprints within Hamming distance `d` match on at least three of any `d + 3` bit blocks.
Distinct fingerprints are therefore bucketed on every combination of three blocks, and the distance
is verified within each bucket (Manku et al. 2007). Oversized buckets are split recursively by
applying the same principle to the bits that vary within them. No near-duplicate pair is missed,
and the size of every bucket that a task compares is bounded.
"""

from __future__ import annotations

import itertools
import string
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lyricmill.llm.blocks import rebatch_by_size
from lyricmill.llm.components import connected_components, local_connected_components
from lyricmill.llm.documents import (
    WHITE_SPACE,
    select_document_texts,
    exclude_documents,
)
from lyricmill.operators.columns import with_column_evaluated_once
from lyricmill.operators.joins import skew_aware_join
from lyricmill.scratch import ScratchSpace, materialize

_BLOCK_BYTES = 2**18
_BUCKET_KEYS = ["mask", "bits"]
_LOW_BIT_OF_HALVES = np.uint64(1 << 32 | 1)


def compute_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return the `doc_id` and SimHash `fingerprint` (a `bigint`) of each document.

    Text is ASCII-lowercased and split on ASCII whitespace. A bit is set if it is set in the XXH64
    hash of more than half of the shingles, counting duplicates, so ties resolve to 0. A text with
    fewer than `shingle_words` words forms a single shingle. Null or blank text has fingerprint 0.
    """
    lowercased = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words_expr = F.regexp_extract_all(lowercased, F.lit(f"[^{WHITE_SPACE}]+"), 0)
    words = F.col("words")

    def hash_shingle(start: Column) -> Column:
        shingle = [F.get(words, start + n) for n in range(shingle_words)]
        return F.xxhash64(F.concat_ws(" ", *shingle))

    def aggregate_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_size(batches, "bytes", _BLOCK_BYTES):
            fingerprints = _majority_bits(block["hashes"])
            yield pa.record_batch(
                {"doc_id": block["doc_id"], "fingerprint": fingerprints}
            )

    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - shingle_words, F.lit(0)))
    hashes = F.when(F.size(words) > 0, F.transform(starts, hash_shingle)).otherwise(
        F.lit([0])
    )
    hashed = with_column_evaluated_once(
        select_document_texts(documents), "words", words_expr
    ).select(
        "doc_id",
        hashes.alias("hashes"),
        (F.size(words).cast("long") * 8).alias("bytes"),
    )
    return hashed.mapInArrow(aggregate_hashes, "doc_id bigint, fingerprint bigint")


def cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, max_bucket_size: int = 2048
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id`, the smallest `doc_id` in the cluster.

    Clusters are the connected components formed by linking fingerprints within Hamming distance
    `max_distance`. Fingerprints are deduplicated before the search. The input is scanned several
    times, so materialize it first.

    Args:
        max_bucket_size: larger buckets are split further. Does not affect the result.
    """
    with ScratchSpace(fingerprints.sparkSession, "buckets") as scratch:
        distinct = scratch.materialize(fingerprints.select("fingerprint").distinct())
        members = _bucket_members(
            distinct, max_distance, max(max_bucket_size, 2**max_distance), scratch
        )
        roots = connected_components(_spanning_edges(members, max_distance))
    roots = roots.toDF("fingerprint", "root")
    with_root = skew_aware_join(fingerprints, roots, "fingerprint", "doc_id", "left")
    with_root = with_root.withColumn("root", F.coalesce("root", "fingerprint"))
    groups = with_root.groupBy("root").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("size")
    )
    return skew_aware_join(
        with_root, groups.filter("size > 1"), "root", "doc_id", "left"
    ).select(
        "doc_id", "fingerprint", F.coalesce("first", "doc_id").alias("component_id")
    )


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Fingerprint and cluster the documents, returning `doc_id`, `fingerprint` and `component_id`.

    Null and blank texts all fall into one cluster. Rows with a null `doc_id` are ignored, rows
    with the same `doc_id` are treated as one document, and other columns are not read. Empty input
    yields no rows.
    """
    fingerprints = materialize(
        compute_fingerprints(documents, shingle_words), "fingerprints"
    )
    return cluster_fingerprints(fingerprints, max_distance)


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep only the document with the smallest `doc_id` in each cluster, leaving it unchanged."""
    groups = near_duplicate_groups(documents, shingle_words, max_distance)
    return exclude_documents(documents, groups.filter("doc_id != component_id"))


def _majority_bits(hashes: pa.ListArray) -> np.ndarray:
    """Return the bitwise strict majority of each list of hashes. Lists must be non-empty."""
    values = hashes.flatten().to_numpy().view(np.uint64)
    sizes = hashes.value_lengths().to_numpy()
    starts = np.cumsum(sizes) - sizes
    halves = np.zeros((len(sizes), 2), np.uint32)
    # Each 64-bit sum counts the same bit position in the low and high 32-bit halves at once.
    for bit in range(32):
        bit_counts = np.add.reduceat((values >> bit) & _LOW_BIT_OF_HALVES, starts)
        is_majority = bit_counts.view(np.uint32).reshape(-1, 2) > sizes[:, None] // 2
        halves |= is_majority.astype(np.uint32) << bit
    return halves.view(np.int64).ravel()


def _bucket_members(
    fingerprints: DataFrame,
    max_distance: int,
    max_bucket_size: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Assign distinct fingerprints to buckets of 2 to `max_bucket_size` members.

    Every pair within `max_distance` shares at least one bucket.
    """
    fingerprint = F.col("fingerprint")
    masks = F.array(*(F.lit(mask).cast("long") for mask in _block_masks(max_distance)))
    pending = fingerprints.select(fingerprint, F.explode(masks).alias("mask"))
    assigned = []
    while True:
        keyed = pending.withColumn("bits", fingerprint.bitwiseAND(F.col("mask")))
        varying_bits = (
            F.bit_or(fingerprint).bitwiseXOR(F.bit_and(fingerprint)).alias("varying")
        )
        buckets = keyed.groupBy(_BUCKET_KEYS).agg(
            F.count("*").alias("size"), varying_bits
        )
        buckets = scratch.materialize(buckets.filter("size > 1"))
        assigned.append(
            keyed.join(
                buckets.filter(F.col("size") <= max_bucket_size),
                _BUCKET_KEYS,
                "left_semi",
            )
        )
        oversized = buckets.filter(F.col("size") > max_bucket_size)
        if oversized.isEmpty():
            return reduce(DataFrame.union, assigned)
        refined = oversized.select(
            *_BUCKET_KEYS, _refined_masks(max_distance).alias("finer")
        )
        rebucketed = keyed.join(refined, _BUCKET_KEYS).select(
            fingerprint, F.explode("finer").alias("mask")
        )
        pending = scratch.materialize(rebucketed.distinct())


def _block_masks(max_distance: int) -> list[int]:
    """Return a signed 64-bit mask for each combination of three of `max_distance + 3` blocks."""
    num_blocks = max_distance + 3
    blocks = [
        sum(1 << bit for bit in range(start, 64, num_blocks))
        for start in range(num_blocks)
    ]
    return [
        (sum(triple) + 2**63) % 2**64 - 2**63
        for triple in itertools.combinations(blocks, 3)
    ]


def _refined_masks(max_distance: int) -> Column:
    """Build `max_distance + 1` masks: a bucket's constant bits plus one block of varying bits."""
    num_blocks = max_distance + 1
    one = F.lit(1).cast("long")
    varying_positions = F.filter(
        F.sequence(F.lit(0), F.lit(63)), lambda pos: F.bit_get("varying", pos) == 1
    )

    def build_mask(block: Column) -> Column:
        return F.aggregate(
            F.filter(varying_positions, lambda _, i: i % num_blocks == block),
            F.bitwise_not("varying"),
            lambda acc, pos: acc.bitwiseOR(F.call_function("shiftleft", one, pos)),
        )

    return F.transform(F.sequence(F.lit(0), F.lit(num_blocks - 1)), build_mask)


def _spanning_edges(members: DataFrame, max_distance: int) -> DataFrame:
    """Verify each bucket's candidate pairs and emit only the edges needed to connect matches."""

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_size(batches, "bytes", _BLOCK_BYTES):
            fingerprints = block["members"].flatten().to_numpy()
            bucket_sizes = block["members"].value_lengths().to_numpy()
            left, right = _find_close_pairs(
                fingerprints.view(np.uint64), bucket_sizes, max_distance
            )
            nodes, node_indices = np.unique(fingerprints, return_inverse=True)
            roots = nodes[
                local_connected_components(
                    len(nodes), node_indices[left], node_indices[right]
                )
            ]
            yield pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)

    buckets = members.groupBy(_BUCKET_KEYS).agg(
        F.collect_list("fingerprint").alias("members"),
        (F.count("*") * 8).alias("bytes"),
    )
    return buckets.select("members", "bytes").mapInArrow(
        verify_candidates, "node bigint, root bigint"
    )


def _find_close_pairs(
    fingerprints: np.ndarray, bucket_sizes: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the index pairs within `max_distance` in each of the contiguous buckets."""
    bucket_ends = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
    left = np.arange(len(fingerprints))
    pairs = [np.empty((2, 0), np.int64)]
    for offset in range(1, bucket_sizes.max()):
        left = left[left + offset < bucket_ends[left]]
        matched = left[
            np.bitwise_count(fingerprints[left] ^ fingerprints[left + offset])
            <= max_distance
        ]
        pairs.append(np.stack([matched, matched + offset]))
    return np.concatenate(pairs, axis=1)
