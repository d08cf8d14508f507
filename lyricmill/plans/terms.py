"""Jobs that extract n-grams from the feature table and build the models' vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lyricmill.functions.terms import words_in_term
from lyricmill.models.term_table import TEXT_COLUMN
from lyricmill.models.vocabulary import (
    TrainingSet,
    TrainingTexts,
    count_common_terms,
    counted_terms,
)
from lyricmill.operators import preparation, profiles
from lyricmill.operators.ranking import with_position
from lyricmill.sources.outputs import Output
from lyricmill.sources.tables import read_texts

__all__ = [
    "ngram_term_counts",
    "approx_vocabulary_size",
    "approx_common_terms",
    "fit_vocabulary",
    "term_weights",
    "term_presence",
]


def ngram_term_counts(
    spark: SparkSession, input_dir: str, max_words: int = 2
) -> DataFrame:
    """Count the n-grams in each song (unigrams and bigrams by default)."""
    features = read_texts(spark, input_dir, "song_features")
    counts = features.select("row_id", F.inline(counted_terms(max_words)))
    word_count = words_in_term(F.col("term")).alias("words")
    return counts.select(
        "row_id", "term", word_count, F.col("occurrences").cast("bigint")
    )


def approx_vocabulary_size(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate distinct unigram and bigram counts per genre and overall, to size the models."""
    return profiles.estimate_vocabulary(read_texts(spark, input_dir, "song_features"))


def approx_common_terms(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the terms that occur in over half of the training songs and will be dropped.

    Avoids counting every bigram, but still returns exact document frequencies.
    """
    training = read_training_texts(spark, input_dir)
    common_terms = count_common_terms(
        training.rows, training.max_docs, training.settings.max_words
    )
    row_count = F.lit(training.size).cast("bigint")
    doc_freq = F.try_divide("doc_count", row_count)
    return common_terms.select(
        "term", doc_freq.alias("doc_share"), row_count.alias("training_rows")
    )


def fit_vocabulary(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a vocabulary of the terms that occur in at most half of the training songs.

    Indexes the terms in code-point order and publishes them as the `vocabulary` table.
    """
    terms = read_training_texts(spark, input_dir).count_terms(["occurrences"]).members
    indexed_terms = with_position(terms, ["term"], name="term_index")
    vocabulary = indexed_terms.select("term", "term_index", "doc_count", "occurrences")
    return (Output.at(spark, output_dir) / "vocabulary").publish_table(vocabulary)


def term_weights(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each song's L2-normalized term frequencies over the training vocabulary."""
    training = read_training_texts(spark, input_dir)
    features = read_texts(spark, input_dir, "song_features")
    holdout_texts = features.filter(~preparation.is_training_row()).select(
        "row_id", TEXT_COLUMN
    )
    return training.term_weights().unionByName(
        training.count_terms().term_weights(holdout_texts, ["row_id"])
    )


def term_presence(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each song's vocabulary terms, and count its terms that are too common or unseen."""
    texts = read_texts(spark, input_dir, "song_features").select("row_id", TEXT_COLUMN)
    training = read_training_texts(spark, input_dir)
    if not texts.groupBy("row_id").count().filter("count > 1").isEmpty():
        # Rows with the same row_id belong to one song, so their terms must be aggregated.
        return training.count_terms().term_presence(texts, ["row_id"])
    training = training.tokenized()
    vocabulary = training.count_terms()
    holdout_presence = vocabulary.term_presence(
        texts.filter(~preparation.is_training_row()), ["row_id"]
    )
    return holdout_presence.unionByName(vocabulary.training_presence(training))


def read_training_texts(spark: SparkSession, input_dir: str) -> TrainingTexts:
    """Read the texts of the feature table's training rows, ignoring class labels."""
    return TrainingTexts(
        preparation.select_training_rows(read_texts(spark, input_dir, "song_features"))
    )


def read_training_set(
    spark: SparkSession, input_dir: str, label: str = "group_no"
) -> TrainingSet:
    """Read the feature table's training rows that have both text and a `label`."""
    features = read_texts(spark, input_dir, "song_features")
    return TrainingSet(preparation.select_training_rows(features, label), label)
