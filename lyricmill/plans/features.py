"""Build, export, load and validate the feature table, which has one row per song."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lyricmill.functions.randomness import DEFAULT_SEED
from lyricmill.operators import corpus, lookups, lyrics, preparation, profiles, sampling
from lyricmill.operators.joins import broadcast_if_small
from lyricmill.plans.lyrics import read_lemmas, read_polarities, read_word_tables
from lyricmill.scratch import materialize
from lyricmill.session import run_concurrently
from lyricmill.sources.feature_csv import parse_feature_lines, read_csv, write_csv
from lyricmill.sources.outputs import Output
from lyricmill.sources.stored_tables import CORPUS_KEY, KeyedTable
from lyricmill.sources.tables import (
    FEATURE_COLUMNS,
    SCHEMAS,
    feature_schema,
    read_table,
    read_texts,
)

__all__ = [
    "genre_song_counts",
    "accepted_song_totals",
    "build_feature_table",
    "refresh_song_features",
    "export_feature_csv",
    "load_feature_csv",
    "validate_feature_table",
    "genre_lyric_profile",
    "approx_length_quantiles",
]

# The per-genre song cap is the smallest genre's file count plus this margin.
CAP_SLACK = 1

FEATURE_TABLE_SCHEMA = f"doc_id bigint, {feature_schema()}"


def genre_song_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count stored songs per genre and group, and report the size of the smallest genre."""
    songs = corpus.filter_song_files(read_table(spark, input_dir, "lyric_files"))
    return corpus.count_songs_per_genre(
        songs, read_table(spark, input_dir, "genre_groups")
    )


def accepted_song_totals(
    spark: SparkSession, input_dir: str, slack: int = CAP_SLACK
) -> DataFrame:
    """Count the songs that pass the feature job's length filter and cap, per genre and in total."""
    songs = lyrics.with_structure(
        corpus.filter_song_files(read_texts(spark, input_dir, "lyric_files"))
    )
    cleaned = lyrics.with_cleaned_lyrics(
        songs, ["doc_id"], read_lemmas(spark, input_dir)
    )
    genre_counts = cleaned.groupBy("genre").agg(
        F.count("*").alias("songs"), F.count_if("long_enough").alias("qualifying")
    )
    cap = (
        sampling.count_per_class(songs, "genre").agg(F.min("examples") + slack).scalar()
    )
    return profiles.with_total_row(
        genre_counts.withColumn("accepted", F.least("qualifying", cap))
    )


def build_feature_table(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    slack: int = CAP_SLACK,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Build features from the corpus: structure, cleaned text, sentiment, group and training flag.

    Drops songs whose cleaned text is too short. Each genre keeps its first songs, up to the
    smallest genre's file count plus `slack`, and exactly 80% of the remaining songs are flagged
    for training. Publishes `features` (the returned table), `features_csv` and `accepted_songs`.
    """
    songs = corpus.filter_song_files(read_texts(spark, input_dir, "lyric_files"))
    return publish_features(songs, input_dir, Output.at(spark, output_dir), slack, seed)


def publish_features(
    songs: DataFrame,
    input_dir: str,
    output: Output,
    slack: int = CAP_SLACK,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run the `build_feature_table` steps on `songs`; `doc_id` must be unique within a genre.

    Word lists and genre groups are read from `input_dir`.
    """
    spark = output.spark
    key_cols = ["genre", "doc_id"]

    def materialize_eligible_songs() -> DataFrame:
        structured = lyrics.with_structure(songs.select(*key_cols, "song", "lyrics"))
        cleaned = lyrics.with_cleaned_lyrics(
            structured, key_cols, read_lemmas(spark, input_dir)
        )
        return materialize(
            cleaned.filter("long_enough").drop("lyric_lines"), "qualifying"
        )

    eligible_songs, min_class_size, polarities = run_concurrently(
        spark,
        materialize_eligible_songs,
        lambda: sampling.get_min_class_size(songs, "genre"),
        lambda: read_polarities(spark, input_dir),
    )
    capped = sampling.limit_per_class(
        eligible_songs, "genre", "doc_id", min_class_size + slack
    )
    # Sentiment scoring is half of the per-song cost, so run it after applying the cap.
    scored = lyrics.with_sentiment(
        sampling.exact_split(capped, key_cols, seed=seed), key_cols, polarities
    )
    labelled = corpus.with_group(scored, read_table(spark, input_dir, "genre_groups"))
    features = labelled.withColumn("lyric_lines", lyrics.concat_valid_lines())
    published = (output / "features").publish_table(
        features.select("doc_id", *FEATURE_COLUMNS)
    )
    accepted_counts = profiles.with_total_row(
        published.groupBy("genre").agg(F.count("*").alias("accepted"))
    )
    run_concurrently(
        spark,
        lambda: (output / "features_csv").publish(
            partial(write_csv, published.drop("doc_id"))
        ),
        lambda: (output / "accepted_songs").publish_table(accepted_counts),
    )
    return published


def refresh_song_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh stored song features, recomputing only new and changed songs.

    The `current_features` table stores a hash of each row's source text. Each run upserts songs
    from the lyric files and artist lookups whose hash is new or different, and deletes rows for
    removed files. Songs that are too short are stored with a hash and null features. Returns the
    songs that have features; `recomputed` flags those whose text came from this run's lookups.
    """
    feature_cols = [
        "cleaned_lyrics",
        "line_cnt",
        "verse_chorus_cnt",
        *lyrics.SENTIMENT_COLUMNS,
    ]
    schema = f"{feature_schema(*CORPUS_KEY, *feature_cols)}, text_hash bigint"
    table = KeyedTable(
        Output.at(spark, output_dir) / "current_features", schema, CORPUS_KEY
    )
    word_tables = read_word_tables(spark, input_dir)

    def upsert_changed_songs(files: DataFrame) -> None:
        songs = corpus.filter_song_files(files).withColumn(
            "text_hash", F.xxhash64("lyrics")
        )
        changed = table.changed_rows(songs, ["text_hash"])
        features = lyrics.with_features(changed, CORPUS_KEY, *word_tables)
        masked_cols = {
            name: F.when(F.col("long_enough"), F.col(name)) for name in feature_cols
        }
        table.upsert(features.withColumns(masked_cols))

    incoming = lookups.get_latest_saves(read_table(spark, input_dir, "artist_lookups"))
    incoming_keys = broadcast_if_small(
        incoming.select(*CORPUS_KEY, F.lit(True).alias("recomputed"))
    )
    files = corpus.deduplicate_files(read_texts(spark, input_dir, "lyric_files"))
    if table.exists():
        source_keys = files.select(CORPUS_KEY).union(incoming_keys.select(CORPUS_KEY))
        deleted_keys = (
            table.read().select(CORPUS_KEY).join(source_keys, CORPUS_KEY, "left_anti")
        )
        table.upsert(deleted_keys, delete_where=F.lit(True))
    upsert_changed_songs(files.join(incoming_keys, CORPUS_KEY, "left_anti"))
    upsert_changed_songs(incoming)
    current_features = (
        table.read().filter(F.col("cleaned_lyrics").isNotNull()).drop("text_hash")
    )
    return current_features.join(incoming_keys, CORPUS_KEY, "left").fillna(
        False, "recomputed"
    )


def export_feature_csv(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the feature table as CSV for external tools, then read it back and return it."""
    features = read_table(spark, input_dir, "song_features")
    path = (Output.at(spark, output_dir) / "feature_export").publish(
        partial(write_csv, features)
    )
    return read_csv(spark, path, SCHEMAS["song_features"])


def load_feature_csv(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse a raw feature CSV against its schema and quarantine lines with format or type errors.

    Publishes `loaded_features` (typed rows) and `quarantined_lines` (raw text and reason). Returns
    every line with its `status`, plus the parsed values when the status is "ok".
    """
    output = Output.at(spark, output_dir)
    lines = read_texts(spark, input_dir, "feature_csv_lines")
    status = F.col("status")
    is_invalid = status.isin("malformed", "bad_number")
    parsed = parse_feature_lines(lines).withColumn(
        "line", F.when(is_invalid, F.col("line"))
    )
    parsed = materialize(parsed, "parsed-lines")
    valid_rows = parsed.filter(status == "ok").select("line_id", *FEATURE_COLUMNS)
    quarantined = parsed.filter(is_invalid).select(
        "line_id", "line", status.alias("reason")
    )
    run_concurrently(
        spark,
        lambda: (output / "loaded_features").publish_table(valid_rows),
        lambda: (output / "quarantined_lines").publish_table(quarantined),
    )
    return parsed.drop("line")


def validate_feature_table(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate an incoming feature table against the feature job's invariants.

    Splits the input into `sound_features` and `quarantined_features` and publishes both, along with
    `broken_rule_counts`. Returns one (row_id, rule) row per rule violation.
    """
    output = Output.at(spark, output_dir)
    features = read_table(spark, input_dir, "song_features")
    checked = preparation.with_rule_violations(
        features, read_table(spark, input_dir, "genre_groups")
    )
    is_valid = F.size("broken_rules") == 0

    def quarantine_invalid_rows() -> DataFrame:
        quarantined = (output / "quarantined_features").publish_table(
            checked.filter(~is_valid)
        )
        violations = quarantined.select(
            "row_id", F.explode("broken_rules").alias("rule")
        )
        violation_counts = violations.groupBy("rule").agg(F.count("*").alias("rows"))
        (output / "broken_rule_counts").publish_table(violation_counts)
        return violations

    valid_rows = checked.filter(is_valid).drop("broken_rules")
    violations, _ = run_concurrently(
        spark,
        quarantine_invalid_rows,
        lambda: (output / "sound_features").publish_table(valid_rows),
    )
    return violations


def genre_lyric_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute per-genre summary statistics for the structure and sentiment features."""
    return profiles.profile_genres(read_table(spark, input_dir, "song_features"))


def approx_length_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate cleaned text length quantiles per genre to assess the minimum and truncation lengths."""
    return profiles.estimate_length_quantiles(
        read_table(spark, input_dir, "song_features")
    )
