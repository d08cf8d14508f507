"""Operators for the stored corpus: (doc_id, genre, song, lyrics, saved_at) rows, labelled by folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lyricmill.functions.strings import TEXT_SUFFIX
from lyricmill.operators.grouping import latest_per_key
from lyricmill.operators.joins import broadcast_if_small, try_broadcast

# Sibling of the genre folders that contains artist lists instead of songs.
ROSTER_FOLDER = "all_artists"


def filter_song_files(files: DataFrame) -> DataFrame:
    """Keep only song files, i.e. text files outside the roster folder."""
    return files.filter(
        F.col("song").endswith(TEXT_SUFFIX) & (F.col("genre") != ROSTER_FOLDER)
    )


def deduplicate_files(files: DataFrame) -> DataFrame:
    """Keep the most recently saved row for each genre and file name.

    Duplicates are rare, so the duplicate keys are found first. The lyrics are shuffled only if
    there are too many of those keys to broadcast.
    """
    key_cols = ["genre", "song"]
    order_by = ["saved_at", "doc_id"]
    latest_doc_id = F.when(
        F.count("*") > 1, F.max(F.struct(*order_by))["doc_id"]
    ).alias("_last")
    duplicate_keys = try_broadcast(
        files.groupBy(key_cols).agg(latest_doc_id).dropna(subset=["_last"])
    )
    if duplicate_keys is None:
        return latest_per_key(files, key_cols, order_by)
    is_latest = F.col("_last").isNull() | (F.col("_last") == F.col("doc_id"))
    return (
        files.join(duplicate_keys, key_cols, "left")
        .filter(is_latest)
        .select(files.columns)
    )


def with_group(df: DataFrame, groups: DataFrame) -> DataFrame:
    """Add the `group_no` of each row's genre, or null if the genre is not in `groups`."""
    return df.join(
        broadcast_if_small(groups.select("genre", "group_no")), "genre", "left"
    )


def count_songs_per_genre(songs: DataFrame, groups: DataFrame) -> DataFrame:
    """Count songs per genre, along with the group total and the smallest genre's count."""
    genre_counts = songs.groupBy("genre").agg(F.count("*").alias("songs"))
    group_total = F.sum("songs").over(Window.partitionBy("group_no"))
    return genre_counts.join(groups, "genre", "left").select(
        "genre",
        "group_no",
        "report_name",
        "songs",
        F.when(F.col("group_no").isNotNull(), group_total).alias("group_songs"),
        genre_counts.agg(F.min("songs")).scalar().alias("smallest_genre_songs"),
    )
