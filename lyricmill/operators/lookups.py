"""Transformations of the lyrics site's artist search responses, each with a nested song array."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lyricmill.functions.names import artist_key
from lyricmill.functions.titles import quoted_title, song_file_name
from lyricmill.operators.grouping import latest_per_key

# The order in which songs are saved. A later save overwrites an earlier one of the same name.
SAVE_ORDER = ["finished_at", "lookup_id", "song_rank"]

STATUS_OK = "ok"


def explode_lookup_songs(lookups: DataFrame) -> DataFrame:
    """Explode responses into one row per song, with `song_rank`, `title`, `lyrics` and `status`.

    The status is "no_title", "no_lyrics" or "ok". Duplicate responses produce duplicate rows.
    """
    lookup_cols = ["lookup_id", "genre", "artist", "finished_at"]
    songs = lookups.select(
        *lookup_cols, F.posexplode("songs").alias("place", "found")
    ).select(
        *lookup_cols,
        (F.col("place") + 1).alias("song_rank"),
        quoted_title(F.col("found.heading")).alias("title"),
        "found.lyrics",
    )
    status = (
        F.when(F.col("title").isNull(), "no_title")
        .when(F.col("lyrics").isNull(), "no_lyrics")
        .otherwise(STATUS_OK)
    )
    return songs.withColumn("status", status)


def get_song_statuses(lookups: DataFrame) -> DataFrame:
    """Return the deduplicated rows of `explode_lookup_songs`, without lyrics."""
    columns = ["lookup_id", "song_rank", "genre", "artist", "title", "status"]
    return explode_lookup_songs(lookups).select(columns).distinct()


def get_invalid_songs(lookups: DataFrame) -> DataFrame:
    """Return the `get_song_statuses` rows for songs with a missing title or lyrics."""
    return get_song_statuses(lookups).filter(F.col("status") != STATUS_OK)


def failed_lookups(lookups: DataFrame) -> DataFrame:
    """Return the failed lookups. An empty result does not count as a failure."""
    failed = lookups.filter(~_is_successful())
    return failed.select("lookup_id", "genre", "artist", "finished_at").distinct()


def get_latest_saves(lookups: DataFrame) -> DataFrame:
    """Return the most recently saved song for each genre and file name."""
    return latest_per_key(_get_valid_saves(lookups), ["genre", "song"], SAVE_ORDER)


def count_saves(lookups: DataFrame) -> DataFrame:
    """Count `saves` per genre and file name. Duplicate responses count once."""
    save_count = F.count_distinct("lookup_id", "song_rank").alias("saves")
    return _get_valid_saves(lookups).groupBy("genre", "song").agg(save_count)


def get_pending_artists(artists: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return roster artists with no successful lookup in their genre, with their failure counts."""
    key = ["genre", "artist_key"]
    attempts = lookups.select(
        "genre",
        artist_key(F.col("artist")).alias("artist_key"),
        "lookup_id",
        "finished_at",
        _is_successful().alias("succeeded"),
    )
    attempt_stats = (
        attempts.distinct()
        .groupBy(key)
        .agg(
            F.bool_or("succeeded").alias("done"),
            F.count("*").alias("failures"),
            F.max_by("lookup_id", F.struct("finished_at", "lookup_id")).alias(
                "last_lookup_id"
            ),
        )
    )
    artist_statuses = artists.join(attempt_stats, key, "left").fillna(
        {"done": False, "failures": 0}
    )
    return artist_statuses.filter(~F.col("done")).select(
        *key, "failures", "last_lookup_id"
    )


def _get_valid_saves(lookups: DataFrame) -> DataFrame:
    valid_songs = explode_lookup_songs(lookups).filter(F.col("status") == STATUS_OK)
    file_name = song_file_name(F.col("title")).alias("song")
    return valid_songs.select("genre", file_name, "artist", "lyrics", *SAVE_ORDER)


def _is_successful() -> Column:
    # `songs.heading` is null exactly when `songs` is, and lets nested column pruning skip the lyrics.
    return F.col("songs.heading").isNotNull()
