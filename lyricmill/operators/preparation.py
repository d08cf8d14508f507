"""Feature table validation and preprocessing for model training."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lyricmill.functions.strings import is_ascii, strip_digits
from lyricmill.operators.joins import broadcast_if_small
from lyricmill.operators.lyrics import MIN_CLEANED_LENGTH, SENTIMENT_COLUMNS
from lyricmill.operators.sampling import limit_per_class
from lyricmill.scratch import materialize

# Genres that are collected but excluded from modelling.
UNMODELLED_GENRES = ("indie", "edm")

CLEANED_COLUMNS = ["row_id", "genre", "song", "group_no", "cleaned_lyrics"]

_PERCENT_TOLERANCE = 1e-6


class PreparedExamples(NamedTuple):
    """Preprocessed model inputs. Each statistic is None if there are no rows to compute it from.

    Attributes:
        cleaned: the same rows as `clean_for_models`, with all input columns retained.
        balanced: the class-balanced, labelled subset used for training and testing.
        text_length: the length that texts were truncated to.
        genre_rows: the maximum number of rows retained per genre.
    """

    cleaned: DataFrame
    balanced: DataFrame
    text_length: int | None
    genre_rows: int | None


def is_training_row(label: str = "group_no") -> Column:
    """Return whether a row is flagged for training and has a label and text. Never null."""
    has_label_and_text = F.col(label).isNotNull() & F.col("cleaned_lyrics").isNotNull()
    return F.col("is_training").eqNullSafe(1) & has_label_and_text


def select_training_rows(features: DataFrame, label: str = "group_no") -> DataFrame:
    """Select the ID, label and text of rows that satisfy `is_training_row`."""
    return features.filter(is_training_row(label)).select(
        "row_id", label, "cleaned_lyrics"
    )


def select_test_rows(features: DataFrame, *labels: str) -> DataFrame:
    """Select the ID, given label columns and text of test rows with non-null text."""
    is_test_row = (F.col("is_training") == 0) & F.col("cleaned_lyrics").isNotNull()
    return features.filter(is_test_row).select("row_id", *labels, "cleaned_lyrics")


def is_model_eligible(excluded_genres: Sequence[str] = UNMODELLED_GENRES) -> Column:
    """Return whether a row has ASCII text and a non-excluded genre. Null genres are allowed."""
    is_excluded = F.col("genre").isin(list(excluded_genres)).eqNullSafe(True)
    text = F.col("cleaned_lyrics")
    return ~is_excluded & text.isNotNull() & is_ascii(text)


def truncate_to_shortest(
    rows: DataFrame, column: str, length: int | None = None
) -> DataFrame:
    """Truncate texts to `length` (default: the shortest) so text length cannot leak the label."""
    if length is None:
        length = rows.agg(F.min(F.length(column))).first()[0] or 0
    return rows.withColumn(column, F.left(column, F.lit(length)))


def clean_for_models(
    features: DataFrame,
    excluded_genres: Sequence[str] = UNMODELLED_GENRES,
    length: int | None = None,
) -> DataFrame:
    """Filter by `is_model_eligible`, strip digits and truncate texts to a common length."""
    eligible = features.filter(is_model_eligible(excluded_genres)).select(
        CLEANED_COLUMNS
    )
    stripped = eligible.withColumn(
        "cleaned_lyrics", strip_digits(F.col("cleaned_lyrics"))
    )
    return truncate_to_shortest(stripped, "cleaned_lyrics", length)


def clean_and_truncate_text(length: int | None) -> Column:
    """Strip digits from `cleaned_lyrics` and truncate to `length`, as `clean_for_models` does."""
    return F.left(strip_digits(F.col("cleaned_lyrics")), F.lit(length or 0))


def prepare_examples(
    features: DataFrame, excluded_genres: Sequence[str] = UNMODELLED_GENRES
) -> PreparedExamples:
    """Clean the rows, undersample each genre and drop unlabelled rows.

    Each genre is limited to the smallest per-genre count of non-null `song` values.
    """
    eligible = features.filter(is_model_eligible(excluded_genres))
    min_length = F.min(F.length(strip_digits(F.col("cleaned_lyrics")))).alias(
        "shortest"
    )
    genre_stats = eligible.groupBy("genre").agg(
        min_length, F.count("song").alias("named")
    )
    song_count = F.when(F.col("genre").isNotNull(), F.col("named"))
    text_length, genre_rows = genre_stats.agg(
        F.min("shortest"), F.min(song_count)
    ).first()
    cleaned = eligible.withColumn(
        "cleaned_lyrics", clean_and_truncate_text(text_length)
    )
    balanced = limit_per_class(
        cleaned.dropna(subset="genre"), "genre", "row_id", genre_rows or 0
    )
    return PreparedExamples(
        cleaned, balanced.dropna(subset="group_no"), text_length, genre_rows
    )


def count_preparation_steps(
    features: DataFrame, excluded_genres: Sequence[str] = UNMODELLED_GENRES
) -> DataFrame:
    """Report per-genre row and character counts across the cleaning and balancing steps."""
    text = F.col("text")
    eligible_text = F.when(is_model_eligible(excluded_genres), F.col("cleaned_lyrics"))
    masked = features.withColumn("text", eligible_text)
    genre_stats = masked.groupBy("genre").agg(
        F.count("*").alias("input_rows"),
        F.count(text).alias("clean_rows"),
        F.count_if(text.isNotNull() & F.col("song").isNotNull()).alias("named_rows"),
        F.coalesce(F.sum(F.length(text)), F.lit(0)).alias("chars_before"),
        F.min(F.length(strip_digits(text))).alias("shortest"),
    )
    genre_stats = materialize(genre_stats, "genre-figures")
    non_null_genres = genre_stats.filter(F.col("genre").isNotNull())
    min_rows = (
        non_null_genres.filter(F.col("clean_rows") > 0)
        .agg(F.min("named_rows"))
        .scalar()
    )
    min_length = F.coalesce(genre_stats.agg(F.min("shortest")).scalar(), F.lit(0))
    return non_null_genres.select(
        "genre",
        "input_rows",
        "clean_rows",
        F.least("clean_rows", min_rows).alias("balanced_rows"),
        "chars_before",
        (F.col("clean_rows") * min_length).alias("chars_after"),
    )


def with_rule_violations(features: DataFrame, genre_groups: DataFrame) -> DataFrame:
    """Add `broken_rules`, an array of the feature job's data quality rules that each row fails."""
    *percents, total = map(F.col, SENTIMENT_COLUMNS)
    text_cols = map(F.col, ("genre", "song", "lyric_lines", "cleaned_lyrics"))
    cleaned = F.col("cleaned_lyrics")
    in_range = total.between(-100, 100) & _all_of(
        pct.between(0, 100) for pct in percents
    )
    has_valid_sum = _all_of(pct == 0 for pct in percents) | (
        F.abs(sum(percents) - 100) <= _PERCENT_TOLERANCE
    )
    checks = {
        "missing_text": _all_of(text.isNotNull() for text in text_cols),
        "wrong_group": F.col("group_no").eqNullSafe(F.col("_expected_group")),
        "too_short": cleaned.isNull() | (F.length(cleaned) >= MIN_CLEANED_LENGTH),
        "bad_count": (F.col("line_cnt") >= 0) & (F.col("verse_chorus_cnt") >= 0),
        "bad_sentiment": in_range & has_valid_sum,
        "bad_flag": F.col("is_training").isin(0, 1),
    }
    violations = [
        F.when(~check.eqNullSafe(True), rule) for rule, check in checks.items()
    ]
    expected = genre_groups.select("genre", F.col("group_no").alias("_expected_group"))
    return features.join(broadcast_if_small(expected), "genre", "left").select(
        *features.columns, F.array_compact(F.array(*violations)).alias("broken_rules")
    )


def _all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)
