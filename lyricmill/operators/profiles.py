"""Summary statistics for profiling a corpus or feature table before model training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lyricmill.functions.terms import terms
from lyricmill.operators.lexicons import expand_noun_forms
from lyricmill.operators.lyrics import count_tokens

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# The `genre` value of the grand total row.
ALL_GENRES = "all"

# 2**15 registers give a HyperLogLog sketch a standard error of about 0.6%.
_SKETCH_BITS = 15

_PROFILE_MEANS = {
    "mean_lines": "line_cnt",
    "mean_sections": "verse_chorus_cnt",
    "mean_positive": "pos_sentiment",
    "mean_neutral": "neut_sentiment",
    "mean_negative": "neg_sentiment",
    "mean_sentiment": "total_sentiment",
}


def profile_genres(features: DataFrame) -> DataFrame:
    """Compute structure and sentiment statistics per genre, ignoring nulls and NaNs per column."""

    def nan_to_null(name: str) -> Column:
        return F.when(~F.isnan(name), F.col(name))

    return (
        features.filter(F.col("genre").isNotNull())
        .groupBy("genre")
        .agg(
            F.count("*").alias("songs"),
            *[
                F.avg(nan_to_null(source)).alias(name)
                for name, source in _PROFILE_MEANS.items()
            ],
            F.stddev_pop(nan_to_null("total_sentiment")).alias("sentiment_spread"),
        )
    )


def resolve_tokens(
    songs: DataFrame, stop_words: DataFrame, nouns: DataFrame
) -> DataFrame:
    """Return (token, lemma, is_noun, occurrences) for each distinct token, excluding stop words."""
    tokens = count_tokens(songs).filter(F.col("token").isNotNull())
    filtered = tokens.join(
        stop_words.select(F.col("word").alias("token")), "token", "left_anti"
    )
    lemmatized = filtered.join(
        expand_noun_forms(nouns).withColumnRenamed("word", "token"), "token", "left"
    )
    return lemmatized.select(
        "token",
        F.coalesce("lemma", "token").alias("lemma"),
        F.col("lemma").isNotNull().alias("is_noun"),
        "occurrences",
    )


def compute_word_list_coverage(
    songs: DataFrame, stop_words: DataFrame, nouns: DataFrame, lexicon: DataFrame
) -> DataFrame:
    """Count the tokens in each genre that match the stop word, noun and valence lists.

    Tokens are aggregated first, so the joins process each distinct token once per genre.
    """
    word_lists = {
        "is_stop": stop_words.select("word").distinct(),
        "is_noun": expand_noun_forms(nouns).select("word"),
        "is_valence": lexicon.filter(F.col("kind") == "valence").select("token"),
    }
    tokens = count_tokens(songs, ["genre"])
    for flag, word_list in word_lists.items():
        tokens = tokens.join(
            word_list.toDF("token").withColumn(flag, F.lit(True)), "token", "left"
        )

    def sum_occurrences(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("occurrences")).otherwise(0))

    return tokens.groupBy("genre").agg(
        F.sum("occurrences").alias("tokens"),
        F.count("token").alias("distinct_tokens"),
        sum_occurrences(F.col("is_stop")).alias("stop_tokens"),
        sum_occurrences(F.col("is_noun") & F.col("is_stop").isNull()).alias(
            "noun_tokens"
        ),
        sum_occurrences(F.col("is_valence")).alias("valence_tokens"),
    )


def estimate_vocabulary(features: DataFrame) -> DataFrame:
    """Count songs and estimate distinct `unigrams` and `bigrams`, per genre and overall.

    Only fixed-size sketches are shuffled. The overall estimates merge the per-genre sketches.
    """
    term = F.col("term")
    exploded_terms = F.posexplode_outer(terms(F.col("cleaned_lyrics"))).alias(
        "place", "term"
    )
    ngram_filters = {"unigrams": ~term.contains(" "), "bigrams": term.contains(" ")}
    sketches = (
        features.select("genre", exploded_terms)
        .groupBy("genre")
        .agg(
            F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("songs"),
            *[
                F.hll_sketch_agg(F.when(cond, term), _SKETCH_BITS).alias(name)
                for name, cond in ngram_filters.items()
            ],
        )
    )
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in ngram_filters
    ]
    summary = with_total_row(sketches, [F.sum("songs").alias("songs"), *estimates])
    return summary.filter(F.col("genre").isNotNull())


def estimate_length_quantiles(
    features: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate `text_length` percentiles per genre, with a rank error of at most 0.01%."""
    valid_rows = features.dropna(subset=["genre", "cleaned_lyrics"])
    quantiles = F.percentile_approx(
        F.length("cleaned_lyrics"), [pct / 100 for pct in percentiles]
    )
    stats = valid_rows.groupBy("genre").agg(
        F.count("*").alias("songs"), quantiles.alias("lengths")
    )
    by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "lengths")
    rows = stats.select(
        "genre", "songs", F.explode(by_percentile).alias("pct", "text_length")
    )
    return rows.select("genre", "pct", "songs", "text_length")


def with_total_row(
    genre_stats: DataFrame, agg_exprs: Sequence[Column] | None = None
) -> DataFrame:
    """Add a grand total row and an `is_total` flag to per-genre statistics.

    Unlike a rollup, this returns a total row of zeros for empty input.

    Args:
        agg_exprs: aggregate expressions that merge the per-genre rows. Defaults to summing every
            column except `genre`.
    """
    if agg_exprs is None:
        agg_exprs = [
            F.sum(name).alias(name) for name in genre_stats.columns if name != "genre"
        ]
    duplicated = genre_stats.withColumn("is_total", F.explode(F.lit([False, True])))
    empty_total = genre_stats.sparkSession.range(1, numPartitions=1).select(
        F.lit(True).alias("is_total")
    )
    genre = (
        F.when(F.col("is_total"), ALL_GENRES).otherwise(F.col("genre")).alias("genre")
    )
    rows = duplicated.unionByName(empty_total, allowMissingColumns=True)
    return rows.groupBy("is_total", genre).agg(*agg_exprs).fillna(0)
