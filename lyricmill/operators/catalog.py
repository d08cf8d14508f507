"""Select songs from a lyrics site's catalog, which has one row per fetch of a song.

The catalog can be heavily skewed towards one artist. Songs are therefore aggregated or limited to
the top N per artist before being joined to the rosters, and the only join that keeps every song is
salted. Lyrics are excluded from these steps and joined last, to the selected songs only.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lyricmill.functions.names import artist_key
from lyricmill.functions.titles import (
    EXCLUDED_TERMS,
    KEPT,
    song_file_name,
    title_filter_status,
)
from lyricmill.operators.grouping import latest_per_key, top_n_per_key
from lyricmill.operators.joins import (
    compute_hot_key_salts,
    apply_bloom_filter,
    salted_join,
)
from lyricmill.scratch import materialize

SONGS_PER_ARTIST = 30


def get_latest_songs(
    catalog: DataFrame,
    excluded_terms: Mapping[str, str] = EXCLUDED_TERMS,
    non_song_terms: Sequence[str] = (),
) -> DataFrame:
    """Return each song's latest fetch, without lyrics, adding `artist_key` and the title `verdict`."""
    filter_status = title_filter_status(
        F.col("title"), F.col("lyrics"), excluded_terms, non_song_terms
    )
    fetches = catalog.withColumn("verdict", filter_status).drop("lyrics")
    latest = latest_per_key(fetches, ["song_id"], ["fetched_at"])
    return latest.withColumn("artist_key", artist_key(F.col("artist")))


def with_lyrics(songs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join lyrics to a subset of `get_latest_songs`, which must include `song_id` and `fetched_at`.

    A Bloom filter prunes the catalog to roughly these fetches, so few other lyrics are shuffled.
    """
    songs = materialize(songs, "chosen-songs")
    fetches = apply_bloom_filter(catalog, songs.select("song_id", "fetched_at"))
    latest = latest_per_key(fetches, ["song_id"], ["fetched_at"])
    return songs.join(latest.select("song_id", "lyrics").hint("merge"), "song_id")


def top_songs(songs: DataFrame, limit: int = SONGS_PER_ARTIST) -> DataFrame:
    """Return each artist's most popular eligible songs from `get_latest_songs`, with `song_rank`."""
    eligible = songs.filter((F.col("verdict") == KEPT) & (F.col("artist_key") != ""))
    order_by = [F.desc_nulls_last("popularity"), F.asc("song_id")]
    return top_n_per_key(eligible, ["artist_key"], order_by, limit, "song_rank")


def label_with_genres(catalog: DataFrame, artists: DataFrame) -> DataFrame:
    """Return each song's latest fetch once for each genre whose roster lists its artist."""
    salts = compute_hot_key_salts(
        catalog.select(artist_key(F.col("artist")).alias("artist_key"))
    )
    artist_genres = artists.select("genre", "artist_key")
    return salted_join(get_latest_songs(catalog), artist_genres, "song_id", salts)


def artists_without_songs(artists: DataFrame, songs: DataFrame) -> DataFrame:
    """Return the roster artists with no match in `songs`, as (genre, artist_key, mentions)."""
    song_artists = songs.select("artist_key").distinct()
    return artists.join(song_artists, "artist_key", "left_anti").select(
        "genre", "artist_key", "mentions"
    )


def select_roster_songs(
    artists: DataFrame, songs: DataFrame, limit: int = SONGS_PER_ARTIST
) -> DataFrame:
    """Return the `top_songs` of every roster artist, once for each of the artist's genres."""
    return top_songs(songs, limit).join(artists, "artist_key")


def deduplicate_by_title(selected_songs: DataFrame) -> DataFrame:
    """Keep the last saved song for each (genre, title), since it overwrites the others."""
    return latest_per_key(
        selected_songs, ["genre", "title"], ["last_entry", "song_rank"]
    )


def build_corpus_entries(
    artists: DataFrame, songs: DataFrame, limit: int = SONGS_PER_ARTIST
) -> DataFrame:
    """Return deduplicated roster songs by file name, as (genre, song, song_id, artist, fetched_at)."""
    file_name = song_file_name(F.col("title")).alias("song")
    deduplicated = deduplicate_by_title(select_roster_songs(artists, songs, limit))
    return deduplicated.select("genre", file_name, "song_id", "artist", "fetched_at")


def collect_songs(
    artists: DataFrame,
    catalog: DataFrame,
    limit: int = SONGS_PER_ARTIST,
    excluded_terms: Mapping[str, str] = EXCLUDED_TERMS,
    non_song_terms: Sequence[str] = (),
) -> DataFrame:
    """Build the corpus for the given rosters: the output of `build_corpus_entries` plus `lyrics`."""
    entries = build_corpus_entries(
        artists, get_latest_songs(catalog, excluded_terms, non_song_terms), limit
    )
    return with_lyrics(entries, catalog).select(*entries.columns, "lyrics")


def find_overwritten_songs(selected: DataFrame) -> DataFrame:
    """Return the selected songs lost to title deduplication, each with the song that replaces it."""
    columns = ["genre", "title", "song_id", "artist_key", "last_entry", "song_rank"]
    selected = materialize(selected.select(columns), "taken-songs")
    retained = deduplicate_by_title(selected).select(
        "genre",
        "title",
        F.col("song_id").alias("winner_song_id"),
        F.col("artist_key").alias("winner_key"),
    )
    joined = salted_join(
        selected,
        retained,
        "song_id",
        compute_hot_key_salts(selected.select("genre", "title")),
    )
    return joined.filter(F.col("song_id") != F.col("winner_song_id")).select(
        "genre",
        "song_id",
        "title",
        "winner_song_id",
        (F.col("artist_key") == F.col("winner_key")).alias("same_artist"),
    )


def count_collection_steps(
    artists: DataFrame, songs: DataFrame, limit: int = SONGS_PER_ARTIST
) -> DataFrame:
    """Return per-genre counts for each collection step, from roster artists to stored songs."""
    artist_counts = songs.groupBy("artist_key").agg(
        F.count("*").alias("matched"),
        F.count_if(F.col("verdict") == KEPT).alias("eligible"),
    )
    roster_counts = artists.join(artist_counts, "artist_key", "left").fillna(
        0, ["eligible"]
    )
    step_counts = roster_counts.groupBy("genre").agg(
        F.count("*").alias("artists"),
        F.count("matched").alias("matched_artists"),
        F.sum("matched").alias("matched_songs"),
        F.sum("eligible").alias("eligible_songs"),
        F.sum(F.least("eligible", F.lit(limit))).alias("taken_songs"),
    )
    title_count = F.count_distinct("title").alias("stored_songs")
    stored_counts = (
        select_roster_songs(artists, songs, limit).groupBy("genre").agg(title_count)
    )
    return step_counts.join(stored_counts, "genre", "left").fillna(0)
