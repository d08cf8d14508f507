"""Jobs that run each operator on a full table from an input directory and return per-row results.

Jobs that accept an `output_dir` write their files there. If it is omitted, the files go to
scratch space that is kept until the process exits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lyricmill.llm.chat import audit_conversations, format_conversations
from lyricmill.llm.decontamination import contamination_report
from lyricmill.llm.documents import split_by_id_range, document_fold, read_corpus_table
from lyricmill.llm.exact_dedup import DigestIndex
from lyricmill.llm.language_model import score_documents
from lyricmill.llm.packing import pack_documents, write_buckets
from lyricmill.llm.simhash import near_duplicate_groups
from lyricmill.llm.suffix_index import SuffixIndex, remove_spans
from lyricmill.llm.token_files import read_token_files, write_token_files
from lyricmill.llm.tokenizing import TextEncoder
from lyricmill.llm.toxicity import THRESHOLD, ToxicityModel, ToxicityTrainer
from lyricmill.llm.warc import WebArchive, parse_page_id, build_page_records, warc_field
from lyricmill.sources.outputs import Output

__all__ = [
    "archive_pages",
    "chat_transcripts",
    "exact_duplicates",
    "packed_sequences",
    "benchmark_contamination",
    "language_model_scores",
    "export_token_ids",
    "near_duplicates",
    "toxicity_scores",
    "repeated_passages",
]

END_OF_DOCUMENT_ID = 1
PACKING_TOKENIZER = "byte_bpe_50k.json"
EXPORT_TOKENIZER = "word_bpe_49k.json"

# The fold (out of five) that is held out when training each model.
TOXICITY_TEST_FOLD = 0
LANGUAGE_MODEL_TEST_FOLD = 1


def archive_pages(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to `web_archive` as WARC records and return the stored records' metadata."""
    archive = WebArchive(Output.at(spark, output_dir) / "web_archive")
    archive.add(build_page_records(read_corpus_table(spark, input_dir, "pages")))
    header = F.col("header")
    return archive.records().select(
        parse_page_id(warc_field(header, "WARC-Record-ID")).alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.lower(F.hex("digest")).alias("payload_digest"),
        warc_field(header, "WARC-Type").alias("record_type"),
        parse_page_id(warc_field(header, "WARC-Refers-To")).alias("refers_to"),
    )


def chat_transcripts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write formatted conversations to `transcripts`, then parse them back and return digests."""
    formatted = format_conversations(
        read_corpus_table(spark, input_dir, "conversations")
    )
    stored = (Output.at(spark, output_dir) / "transcripts").publish_table(formatted)
    return audit_conversations(stored)


def exact_duplicates(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Add the documents to `digest_index` and report which one is kept for each distinct text."""
    index = DigestIndex(Output.at(spark, output_dir) / "digest_index")
    dedup_results = index.add(read_corpus_table(spark, input_dir, "documents"), batches)
    return dedup_results.withColumn("text_sha256", F.lower(F.hex("digest"))).drop(
        "digest"
    )


def packed_sequences(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Split the documents into power-of-two-length sequences, stored in `sequence_buckets`."""
    encoder = TextEncoder.from_file(
        PACKING_TOKENIZER, END_OF_DOCUMENT_ID, tokenizer_dir
    )
    sequences = pack_documents(
        read_corpus_table(spark, input_dir, "documents"), encoder
    )
    if output_dir:
        sequences = write_buckets(
            sequences, Output(spark, output_dir) / "sequence_buckets"
        )
    return sequences.drop("ids")


def benchmark_contamination(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark passage, allowing word substitutions."""
    benchmark = read_corpus_table(spark, input_dir, "benchmark")
    return contamination_report(
        read_corpus_table(spark, input_dir, "documents"), benchmark
    )


def language_model_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score all documents with a trigram model trained on four of the five folds."""
    is_train = document_fold() != LANGUAGE_MODEL_TEST_FOLD
    return score_documents(read_corpus_table(spark, input_dir, "documents"), is_train)


def export_token_ids(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Export token IDs to Arrow files in `token_files` and return the stored rows' metadata."""
    encoder = TextEncoder.from_file(EXPORT_TOKENIZER, END_OF_DOCUMENT_ID, tokenizer_dir)
    documents = read_corpus_table(spark, input_dir, "documents")
    path = write_token_files(
        documents, encoder, Output.at(spark, output_dir) / "token_files"
    )
    return (
        read_token_files(spark, path)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster documents by transitively linking SimHash fingerprints within Hamming distance 3."""
    groups = near_duplicate_groups(read_corpus_table(spark, input_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_scores(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a toxicity classifier, save it to `toxicity_model` and score all documents."""
    model = train_toxicity_model(spark, input_dir)
    model.save(Output.at(spark, output_dir) / "toxicity_model")
    return model.score(read_corpus_table(spark, input_dir, "documents")).select(
        "doc_id",
        (document_fold() == TOXICITY_TEST_FOLD).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def repeated_passages(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Remove every repeated 400-byte substring and store the remaining text in `trimmed_texts`.

    Documents are added to a new suffix index in `batches` batches. The batch count does not affect
    the result.
    """
    documents = read_corpus_table(spark, input_dir, "documents")
    index = SuffixIndex(Output.at(spark, None))
    for batch_id, batch in enumerate(split_by_id_range(documents, batches)):
        index.add(batch, name=f"batch {batch_id}")
    trimmed = remove_spans(documents, index.repeated_spans(documents))
    if output_dir:
        trimmed = (Output(spark, output_dir) / "trimmed_texts").publish_table(trimmed)
    return trimmed.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def train_toxicity_model(spark: SparkSession, input_dir: str) -> ToxicityModel:
    """Train a toxicity classifier on the labelled documents, excluding the test fold."""
    labels = read_corpus_table(spark, input_dir, "labels")
    train_labels = labels.filter(document_fold() != TOXICITY_TEST_FOLD)
    return ToxicityTrainer().fit(
        read_corpus_table(spark, input_dir, "documents"), train_labels
    )
