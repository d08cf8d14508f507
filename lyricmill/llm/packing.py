"""Sequence packing by power-of-two decomposition, with no padding or cross-document sequences.

A document of 5,000 tokens becomes sequences of 2048, 2048, 512, 256, 128 and 8 tokens. Sequences
of the same length form a bucket, and each training step samples its batch from a single bucket.
See Pouransari et al. 2024, "Dataset Decomposition".
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lyricmill.llm.blocks import binary_array, lengths_to_offsets
from lyricmill.llm.documents import select_document_texts
from lyricmill.llm.tokenizing import EncodedBlock, TextEncoder, count_encoding_tasks
from lyricmill.operators.ranking import with_position
from lyricmill.scratch import materialize
from lyricmill.sources.outputs import Output

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)


def pack_documents(
    documents: DataFrame, encoder: TextEncoder, max_length: int = 2048
) -> DataFrame:
    """Tokenize each document and split it into power-of-two-length sequences, longest first.

    Every token belongs to exactly one sequence. A null or empty text yields one sequence with
    only the end-of-document token, and a long text yields as many `max_length` sequences as it
    can fill. Duplicate texts are not removed. Rows with a null `doc_id` are ignored, rows with
    the same `doc_id` are treated as one document, and other columns are not read. Empty input
    yields no sequences.

    Returns:
        One row per chunk with `doc_id`, `start` (token offset in the document), `length` (its
        bucket), the checksum `ids_crc32`, `doc_tokens`, `sequence_id`, `offset` and `ids`
        (little-endian 32-bit). Sequence IDs start at 0 and are ordered by `length`, `doc_id` and
        `start`, so each bucket is a contiguous ID range. Each sequence holds exactly one chunk,
        so `offset` is always 0.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError(f"max_length must be a power of two, not {max_length}")

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in encoder.encode(batches):
            yield _pieces(block, max_length)

    texts = select_document_texts(documents)
    chunks = texts.coalesce(count_encoding_tasks(texts)).mapInArrow(
        encode_and_split, _PIECE_SCHEMA
    )
    chunks = materialize(chunks.withColumn("ids_crc32", F.crc32("ids")), "pieces")
    # Sort only the keys: range partitions with equal row counts would be heavily skewed in bytes.
    keys = ["length", "doc_id", "start"]
    sequences = chunks.join(
        with_position(chunks.select(keys), keys, name="sequence_id"), keys
    )
    return sequences.withColumn("offset", F.lit(0).cast("long")).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def write_buckets(sequences: DataFrame, output: Output) -> DataFrame:
    """Publish the sequences as Parquet partitioned by `length`, and return the stored table."""
    sorted_df = sequences.sortWithinPartitions("length", "sequence_id")
    path = output.publish(
        sorted_df.write.partitionBy("length").option("compression", "zstd").parquet
    )
    return (
        output.spark.read.schema(sequences.schema)
        .parquet(path)
        .select(sequences.columns)
    )


def _pieces(block: EncodedBlock, max_length: int) -> pa.RecordBatch:
    doc_tokens = np.diff(block.offsets)
    bucket_lengths = max_length >> np.arange(max_length.bit_length())
    # Only `max_length` can repeat. Each shorter length corresponds to one bit of the remainder.
    counts = doc_tokens[:, None] // bucket_lengths
    counts[:, 1:] &= 1
    lengths = np.repeat(np.tile(bucket_lengths, len(doc_tokens)), counts.ravel())
    doc_indices = np.repeat(np.arange(len(doc_tokens)), counts.sum(axis=1))
    offsets = lengths_to_offsets(lengths)
    return pa.record_batch(
        {
            "doc_id": block.doc_ids[doc_indices],
            "start": offsets[:-1] - block.offsets[doc_indices],
            "length": lengths,
            "doc_tokens": doc_tokens[doc_indices],
            "ids": binary_array(block.ids, offsets),
        }
    )
