"""Individual lyric processing steps: lines, structure, tokenization, lemmatization and sentiment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lyricmill.operators import catalog, lyrics, profiles
from lyricmill.operators.corpus import filter_song_files
from lyricmill.operators.lexicons import (
    WordLookupTable,
    build_lemma_table,
    build_polarity_table,
)
from lyricmill.session import run_concurrently
from lyricmill.sources.tables import read_table, read_texts

__all__ = [
    "valid_lyric_lines",
    "song_structure",
    "tokenize_lyrics",
    "lemmatize_tokens",
    "clean_lyrics",
    "lexicon_coverage",
    "line_polarity",
    "song_sentiment",
    "artist_sentiment",
]

_KEY = ["doc_id"]


def valid_lyric_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Split lyrics into lines and drop headings, bracketed annotations and whitespace-only lines."""
    return lyrics.explode_valid_lines(read_texts(spark, input_dir, "lyric_files"), _KEY)


def song_structure(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each song's valid line count, verse and chorus count, and concatenated valid lines."""
    songs = _read_files_with_structure(spark, input_dir)
    return songs.select("doc_id", "line_cnt", "verse_chorus_cnt", "lyric_lines")


def tokenize_lyrics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Split each song's valid lines into lowercase alphanumeric word tokens."""
    songs = _read_files_with_structure(spark, input_dir).withColumn(
        "found", lyrics.tokenize_song()
    )
    return songs.select(
        "doc_id",
        F.array_join("found", " ").alias("tokens"),
        F.size("found").alias("token_cnt"),
    )


def lemmatize_tokens(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map each distinct token in the corpus to its noun lemma, excluding stop words."""
    return profiles.resolve_tokens(
        read_texts(spark, input_dir, "lyric_files"),
        read_table(spark, input_dir, "stop_words"),
        read_table(spark, input_dir, "noun_lexicon"),
    )


def clean_lyrics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Lowercase and lemmatize lyrics, remove stop words and flag songs that meet the minimum length."""
    songs = _read_files_with_structure(spark, input_dir)
    cleaned = lyrics.with_cleaned_lyrics(songs, _KEY, read_lemmas(spark, input_dir))
    return cleaned.select("doc_id", "cleaned_lyrics", "long_enough")


def lexicon_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report per-genre token coverage of the stop word list and the noun and sentiment lexicons."""
    return profiles.compute_word_list_coverage(
        filter_song_files(read_texts(spark, input_dir, "lyric_files")),
        read_table(spark, input_dir, "stop_words"),
        read_table(spark, input_dir, "noun_lexicon"),
        read_table(spark, input_dir, "sentiment_lexicon"),
    )


def line_polarity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each line with a lexicon, adjusting for boosters, negation, capitals and punctuation."""
    lines = valid_lyric_lines(spark, input_dir)
    return lyrics.score_lines(
        lines, ["doc_id", "line_no"], read_polarities(spark, input_dir)
    )


def song_sentiment(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each song's positive, neutral and negative line percentages and mean sentiment."""
    songs = _read_files_with_structure(spark, input_dir)
    scored = lyrics.with_sentiment(songs, _KEY, read_polarities(spark, input_dir))
    return scored.select("doc_id", "scored_lines", *lyrics.SENTIMENT_COLUMNS)


def artist_sentiment(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate sentiment per catalog artist over the top songs the collection job would select."""
    song_catalog = read_table(spark, input_dir, "song_catalog")
    top_songs = catalog.top_songs(catalog.get_latest_songs(song_catalog))
    song_keys = top_songs.select("artist_key", "song_id", "fetched_at")
    songs = lyrics.with_structure(catalog.with_lyrics(song_keys, song_catalog))
    scored = lyrics.with_sentiment(
        songs, ["song_id"], read_polarities(spark, input_dir)
    )
    line_count_cols = ("scored_lines", "positive_lines", "negative_lines")
    return scored.groupBy("artist_key").agg(
        F.count("*").alias("songs"),
        *[F.sum(name).alias(name) for name in line_count_cols],
        F.avg("total_sentiment").alias("mean_sentiment"),
    )


def read_lemmas(spark: SparkSession, input_dir: str) -> WordLookupTable:
    """Build the lemma lookup table for text cleaning from the input stop words and noun lexicon."""
    stop_words = read_table(spark, input_dir, "stop_words")
    return build_lemma_table(stop_words, read_table(spark, input_dir, "noun_lexicon"))


def read_polarities(spark: SparkSession, input_dir: str) -> WordLookupTable:
    """Build the polarity lookup table from the input sentiment lexicon."""
    return build_polarity_table(read_table(spark, input_dir, "sentiment_lexicon"))


def read_word_tables(spark: SparkSession, input_dir: str) -> list[WordLookupTable]:
    """Load the lemma and polarity lookup tables concurrently and return them in that order."""
    return run_concurrently(
        spark,
        lambda: read_lemmas(spark, input_dir),
        lambda: read_polarities(spark, input_dir),
    )


def _read_files_with_structure(spark: SparkSession, input_dir: str) -> DataFrame:
    return lyrics.with_structure(read_texts(spark, input_dir, "lyric_files"))
