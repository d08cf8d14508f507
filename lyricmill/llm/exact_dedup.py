"""Exact deduplication against a persistent index of text digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lyricmill.llm.digest_store import DigestStore
from lyricmill.llm.documents import (
    WHITE_SPACE,
    split_by_id_range,
    select_document_texts,
    exclude_documents,
)
from lyricmill.operators.joins import salted_join, compute_salts_from_counts
from lyricmill.scratch import materialize
from lyricmill.sources.outputs import Output

# Matches any whitespace run except a single space, for which replacement would be a no-op.
_IRREGULAR_WHITE_SPACE = rf"[\x09-\x0D][{WHITE_SPACE}]*|\x20[{WHITE_SPACE}]+"


def text_digest(text: Column) -> Column:
    """Return the SHA-256 of a text with whitespace runs collapsed to one space, but not trimmed."""
    return F.unhex(F.sha2(F.regexp_replace(text, _IRREGULAR_WHITE_SPACE, " "), 256))


class DigestIndex:
    """An index mapping the digest of every text seen so far to its canonical `doc_id`.

    The index is bucketed and sorted by digest. Only the distinct digests of each batch are
    shuffled. They are anti-joined against the buckets, and the new ones are appended.

    Null texts are treated as empty. Rows with a null `doc_id` are dropped, the rest are
    deduplicated by `doc_id`, and other columns are not read. Empty input adds no entries.
    """

    def __init__(self, output: Output, buckets: int | None = None):
        self.store = DigestStore(output, "keep_id bigint", buckets)

    def add(self, documents_df: DataFrame, batches: int = 1) -> DataFrame:
        """Add documents to the index and flag which ones to keep.

        A text that is already indexed keeps its existing canonical document. Among new duplicates,
        the document with the smallest `doc_id` is kept. This operation is idempotent.

        Args:
            batches: Number of batches to append, in ascending `doc_id` order. Each is committed
                independently. This does not affect the result.

        Returns:
            One row per document with `doc_id`, `keep_id`, `group_size` (the number of documents in
            this call with the same text), `kept` and `digest`.
        """
        texts_df = select_document_texts(documents_df)
        digests_df = texts_df.select(
            "doc_id", text_digest(F.col("text")).alias("digest")
        )
        digests_df = materialize(digests_df, "digests")
        for batch_df in split_by_id_range(digests_df, batches):
            self.store.append(
                batch_df.groupBy("digest").agg(F.min("doc_id").alias("keep_id"))
            )

        duplicate_counts_df = materialize(
            digests_df.groupBy("digest").count().filter("count > 1"), "copies"
        )
        salts_df = compute_salts_from_counts(duplicate_counts_df, digests_df.count())
        canonical_ids_df = materialize(
            self.store.look_up(digests_df, spread_by="doc_id"), "keepers"
        )
        return salted_join(
            canonical_ids_df, duplicate_counts_df, "doc_id", salts_df, "left"
        ).select(
            "doc_id",
            "keep_id",
            F.coalesce("count", F.lit(1)).alias("group_size"),
            (F.col("doc_id") == F.col("keep_id")).alias("kept"),
            "digest",
        )


def drop_exact_duplicates(
    documents_df: DataFrame, index: DigestIndex | None = None
) -> DataFrame:
    """Return the documents kept by `DigestIndex.add`, unchanged. Uses an empty index by default."""
    index = index or DigestIndex(Output.at(documents_df.sparkSession, None))
    return exclude_documents(
        documents_df, index.add(documents_df).filter(~F.col("kept"))
    )
