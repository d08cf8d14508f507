"""Build training sequences from raw documents: filter, deduplicate, decontaminate and pack.

    spark-submit corpus_pipeline.py <input folder> <output folder>

The input folder contains the tables `documents`, `labels` and `benchmark`. Each stage processes the
full output of the previous stage. All stages but the last only filter rows and preserve extra
columns. Every stage treats null text as empty, reads texts without truncation, drops rows with a
null `doc_id`, deduplicates on `doc_id`, and returns an empty table for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from lyricmill.llm.decontamination import drop_contaminated
from lyricmill.llm.documents import read_corpus_table
from lyricmill.llm.exact_dedup import drop_exact_duplicates
from lyricmill.llm.packing import pack_documents, write_buckets
from lyricmill.llm.queries import (
    END_OF_DOCUMENT_ID,
    PACKING_TOKENIZER,
    train_toxicity_model,
)
from lyricmill.llm.simhash import drop_near_duplicates
from lyricmill.llm.tokenizing import TextEncoder
from lyricmill.llm.toxicity import drop_toxic
from lyricmill.scratch import ScratchSpace
from lyricmill.session import create_session
from lyricmill.sources.outputs import Output


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labelled data in `sf_dir`."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the smallest `doc_id`."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest `doc_id` in each connected component of SimHash near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the `benchmark` table in `sf_dir`."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the documents into sequences of token IDs with power-of-two lengths up to 2048."""
    return pack_documents(
        docs, TextEncoder.from_file(PACKING_TOKENIZER, END_OF_DOCUMENT_ID)
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet for the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    scratch = ScratchSpace(spark, "input")
    for name, stage in STAGES:
        with scratch:
            scratch = ScratchSpace(spark, name)
            docs = scratch.materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the stages and publish the result as `sequence_buckets` in the output folder."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("input")
    parser.add_argument("output")
    args = parser.parse_args()
    spark = create_session()
    write_buckets(
        run(spark, args.input), Output(spark, args.output) / "sequence_buckets"
    )


if __name__ == "__main__":
    main()
