"""Extract structure, cleaned text and sentiment features from raw `lyrics`.

Each step adds columns to the song's row. When the lookup tables can be broadcast, the whole chain
is one map stage: the texts are read once and never shuffled. The large expressions take longer to
build than a small batch takes to run, so they are cached per process.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lyricmill.functions.arrays import array_sum
from lyricmill.functions.lines import (
    DEFAULT_RULES,
    LineRules,
    count_sections,
    is_lyric_line,
    split_lines,
    valid_lines,
)
from lyricmill.functions.polarity import (
    COMPOUND_DECIMALS,
    POLAR_THRESHOLD,
    compound_score,
    is_scorable,
    polarity_bucket,
    sentiment_words,
)
from lyricmill.functions.tokens import tokenize
from lyricmill.operators.columns import with_column_evaluated_once
from lyricmill.operators.lexicons import WordLookupTable

# Songs with fewer characters of cleaned text than this are too short to train on.
MIN_CLEANED_LENGTH = 400

SENTIMENT_COLUMNS = [
    "pos_sentiment",
    "neut_sentiment",
    "neg_sentiment",
    "total_sentiment",
]


def explode_valid_lines(
    songs: DataFrame, key: Sequence[str], rules: LineRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per valid `line`, with its `line_no` in the unfiltered lyrics."""
    lines = F.posexplode(split_lines(F.col("lyrics"))).alias("line_no", "line")
    return songs.select(*key, lines).filter(is_lyric_line(F.col("line"), rules))


def with_structure(songs: DataFrame, rules: LineRules = DEFAULT_RULES) -> DataFrame:
    """Replace `lyrics` with `valid_lines`, `lyric_lines`, `line_cnt` and `verse_chorus_cnt`."""
    lines, structure_cols = _structure_expressions(rules)
    parsed = songs.withColumn("_lines", lines).withColumns(structure_cols)
    return parsed.drop("lyrics", "_lines").withColumns(
        {"lyric_lines": concat_valid_lines(), "line_cnt": F.size("valid_lines")}
    )


def concat_valid_lines() -> Column:
    """Concatenate a song's `valid_lines` into one space-separated string."""
    return F.array_join("valid_lines", " ")


def tokenize_song() -> Column:
    """Tokenize the `lyric_lines` column added by `with_structure`."""
    return tokenize(F.col("lyric_lines"))


def with_cleaned_lyrics(
    songs: DataFrame,
    key: Sequence[str],
    lemmas: WordLookupTable,
    min_length: int = MIN_CLEANED_LENGTH,
) -> DataFrame:
    """Add `cleaned_lyrics` (lemmatized, with stop words removed) and a `long_enough` flag.

    Args:
        songs: the output of `with_structure`.
        lemmas: a lookup table from `build_lemma_table`.
    """
    lemmatized = lemmas.translate(
        songs, key, tokenize_song(), "_lemmas", keep_unlisted=True
    )
    cleaned = with_column_evaluated_once(
        lemmatized, "cleaned_lyrics", F.array_join("_lemmas", " ")
    )
    meets_min_length = F.length("cleaned_lyrics") >= min_length
    return cleaned.drop("_lemmas").withColumn("long_enough", meets_min_length)


def clean_and_filter_lyrics(
    songs: DataFrame, key: Sequence[str], lemmas: WordLookupTable
) -> DataFrame:
    """Replace `lyrics` with `cleaned_lyrics` and keep the songs that meet the minimum length."""
    passthrough_cols = [name for name in songs.columns if name != "lyrics"]
    cleaned = with_cleaned_lyrics(with_structure(songs), key, lemmas)
    return cleaned.filter("long_enough").select(*passthrough_cols, "cleaned_lyrics")


def score_lines(
    lines: DataFrame, key: Sequence[str], polarities: WordLookupTable
) -> DataFrame:
    """Compute the `compound` score and `bucket` of each `line` that is long enough to score."""
    line, words = F.col("line"), F.col("_words")
    tokenized = with_column_evaluated_once(
        lines.filter(is_scorable(line)), "_words", sentiment_words(line)
    )
    with_polarities = polarities.translate(
        tokenized, key, F.transform(words, F.lower), "_entries"
    )
    scored = with_polarities.withColumn(
        "compound", compound_score(line, words, F.col("_entries"))
    )
    return scored.select(
        *key, "compound", polarity_bucket(F.col("compound")).alias("bucket")
    )


def with_sentiment(
    songs: DataFrame, key: Sequence[str], polarities: WordLookupTable
) -> DataFrame:
    """Add `scored_lines`, `positive_lines`, `negative_lines` and the four `SENTIMENT_COLUMNS`.

    The first three sentiment columns are percentages of the scored lines, and the last is 100 times
    their mean compound score. All four are 0 for a song with no scored lines.

    Args:
        songs: the output of `with_structure`.
        polarities: a lookup table from `build_polarity_table`.
    """
    scorable_lines, lowercase_words, compound_scores = _sentiment_expressions()
    tokenized = with_column_evaluated_once(songs, "_scorable", scorable_lines)
    with_polarities = polarities.translate(
        tokenized, key, lowercase_words, "_entries", nested=True
    )
    scored = with_polarities.withColumn("compounds", compound_scores).drop(
        "_scorable", "_entries"
    )
    return with_sentiment_profile(scored).drop("compounds")


def with_sentiment_profile(
    songs: DataFrame, threshold: float = POLAR_THRESHOLD
) -> DataFrame:
    """Aggregate the line scores in `compounds` into the columns described in `with_sentiment`."""
    scale = 10**COMPOUND_DECIMALS
    with_counts = songs.withColumns(
        {
            "scored_lines": F.size("compounds"),
            "positive_lines": F.size(
                F.filter("compounds", lambda score: score >= threshold)
            ),
            "negative_lines": F.size(
                F.filter("compounds", lambda score: score <= -threshold)
            ),
            # Scale to whole numbers before summing, so that scores which cancel give exactly 0.
            "_units": array_sum(
                F.transform("compounds", lambda score: F.rint(score * scale))
            ),
        }
    )
    line_count, positive, negative = map(
        F.col, ("scored_lines", "positive_lines", "negative_lines")
    )
    totals = [
        positive,
        line_count - positive - negative,
        negative,
        F.col("_units") / scale,
    ]
    divisor = F.greatest(line_count, F.lit(1))
    percentages = [total / divisor * 100 for total in totals]
    return with_counts.withColumns(dict(zip(SENTIMENT_COLUMNS, percentages))).drop(
        "_units"
    )


def with_features(
    songs: DataFrame,
    key: Sequence[str],
    lemmas: WordLookupTable,
    polarities: WordLookupTable,
    rules: LineRules = DEFAULT_RULES,
    min_length: int = MIN_CLEANED_LENGTH,
) -> DataFrame:
    """Add the structure, cleaned text and sentiment columns.

    A downstream filter on `long_enough` is pushed down ahead of the sentiment computation.
    """
    cleaned = with_cleaned_lyrics(with_structure(songs, rules), key, lemmas, min_length)
    return with_sentiment(cleaned, key, polarities)


def count_tokens(songs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count `occurrences` of each `token` in raw songs. A song with no tokens yields a null token."""
    tokens = with_structure(songs).select(
        *by, F.explode_outer(tokenize_song()).alias("token")
    )
    return tokens.groupBy(*by, "token").agg(F.count("token").alias("occurrences"))


@cache
def _structure_expressions(rules: LineRules) -> tuple[Column, dict[str, Column]]:
    """Build the expressions for `_lines` and the structure columns derived from it."""
    lines = F.col("_lines")
    structure_cols = {
        "valid_lines": valid_lines(lines, rules),
        "verse_chorus_cnt": count_sections(lines, rules),
    }
    return split_lines(F.col("lyrics")), structure_cols


@cache
def _sentiment_expressions() -> tuple[Column, Column, Column]:
    """Build expressions for the `_scorable` lines, the lookup keys for `_entries` and the scores."""
    scorable_lines = F.transform(
        F.filter("valid_lines", is_scorable),
        lambda line: F.struct(line.alias("text"), sentiment_words(line).alias("words")),
    )
    lowercase_words = F.transform(
        F.col("_scorable.words"), lambda words: F.transform(words, F.lower)
    )
    compound_scores = F.zip_with(
        "_scorable",
        "_entries",
        lambda line, entries: compound_score(line["text"], line["words"], entries),
    )
    return scorable_lines, lowercase_words, compound_scores
