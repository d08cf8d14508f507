"""Jobs that build a corpus of roster artists' songs from a catalog or from lookup responses."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lyricmill.functions.titles import EXCLUDED_TERMS
from lyricmill.operators import catalog, lookups
from lyricmill.operators.corpus import deduplicate_files
from lyricmill.operators.edit_distance import find_nearest_matches
from lyricmill.operators.joins import broadcast_if_small
from lyricmill.plans.rosters import read_roster_artists
from lyricmill.scratch import materialize
from lyricmill.session import run_concurrently
from lyricmill.sources.genre_folders import read_genre_table, write_genre_table
from lyricmill.sources.outputs import Output
from lyricmill.sources.stored_tables import CORPUS_KEY, get_corpus_table
from lyricmill.sources.tables import read_table, read_texts
from lyricmill.sources.text_files import (
    read_song_tree,
    file_skip_reason,
    write_song_tree,
)

__all__ = [
    "screen_catalog_titles",
    "top_songs_per_artist",
    "match_catalog",
    "unmatched_artists",
    "suggest_artist_matches",
    "build_corpus",
    "rescreen_corpus",
    "overwritten_songs",
    "collection_funnel",
    "flatten_lookup_songs",
    "save_lookup_songs",
    "pending_lookups",
    "refresh_corpus",
    "export_corpus_tree",
    "import_corpus_tree",
]

# Title keywords that usually indicate a non-song entry.
NON_SONG_TERMS = ("skit", "tracklist", "interview")


def screen_catalog_titles(
    spark: SparkSession,
    input_dir: str,
    excluded_terms: Mapping[str, str] = EXCLUDED_TERMS,
    non_song_terms: Sequence[str] = (),
) -> DataFrame:
    """Flag entries excluded from collection: freestyles, remixes, live versions and non-songs.

    Args:
        excluded_terms: mapping from each verdict to the title term that triggers it.
        non_song_terms: title terms, such as "track list", that indicate a non-song entry.
    """
    raw_catalog = read_table(spark, input_dir, "song_catalog")
    songs = catalog.get_latest_songs(raw_catalog, excluded_terms, non_song_terms)
    return songs.select("song_id", "title", "verdict")


def top_songs_per_artist(
    spark: SparkSession, input_dir: str, limit: int = catalog.SONGS_PER_ARTIST
) -> DataFrame:
    """Return each artist's most popular songs, excluding freestyles, remixes and live versions."""
    top_songs = catalog.top_songs(_read_current_songs(spark, input_dir), limit)
    return top_songs.select("artist_key", "song_rank", "song_id", "title", "popularity")


def match_catalog(spark: SparkSession, input_dir: str) -> DataFrame:
    """Label every catalog song with the genres whose rosters list its artist."""
    raw_catalog = read_table(spark, input_dir, "song_catalog")
    labelled = catalog.label_with_genres(
        raw_catalog, read_roster_artists(spark, input_dir)
    )
    return labelled.select("genre", "song_id", "artist_key", "title", "popularity")


def unmatched_artists(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the roster artists with no songs in the catalog."""
    songs = _read_current_songs(spark, input_dir)
    return catalog.artists_without_songs(read_roster_artists(spark, input_dir), songs)


def suggest_artist_matches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the closest catalog artist within edit distance 2 for each unmatched roster name.

    Ties are broken by highest song count, then by code-point order.
    """
    songs = _read_current_songs(spark, input_dir).filter(F.col("artist_key") != "")
    candidates = songs.groupBy(F.col("artist_key").alias("suggestion")).agg(
        F.count("*").alias("songs")
    )
    candidates = materialize(candidates, "catalog-artists")
    roster_keys = read_roster_artists(spark, input_dir).select("artist_key").distinct()
    unmatched = roster_keys.join(
        candidates, F.col("artist_key") == F.col("suggestion"), "left_anti"
    )
    tie_breakers = [F.desc("songs"), F.asc("suggestion")]
    matches = find_nearest_matches(
        unmatched, "artist_key", candidates, "suggestion", tie_breakers
    )
    return matches.select("artist_key", "suggestion", "distance", "songs")


def build_corpus(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    songs_per_artist: int = catalog.SONGS_PER_ARTIST,
    excluded_terms: Mapping[str, str] = EXCLUDED_TERMS,
    non_song_terms: Sequence[str] = (),
) -> DataFrame:
    """Collect each roster artist's most popular songs and store them by genre and title.

    Songs are deduplicated by genre and title, keeping the one whose artist is listed last. They are
    upserted into the `corpus` table, leaving other stored titles unchanged. Artists with no songs
    are published as `unmatched_artists`. See `screen_catalog_titles` for the term arguments.
    Returns the collected songs.
    """
    artists = read_roster_artists(spark, input_dir)
    raw_catalog = read_table(spark, input_dir, "song_catalog")
    selection_args = songs_per_artist, excluded_terms, non_song_terms
    return collect_into_corpus(
        artists, raw_catalog, Output.at(spark, output_dir), *selection_args
    )


def collect_into_corpus(
    artists: DataFrame,
    raw_catalog: DataFrame,
    output: Output,
    songs_per_artist: int = catalog.SONGS_PER_ARTIST,
    excluded_terms: Mapping[str, str] = EXCLUDED_TERMS,
    non_song_terms: Sequence[str] = (),
) -> DataFrame:
    """Run the `build_corpus` logic on the given roster artist and catalog DataFrames."""
    songs = catalog.collect_songs(
        artists, raw_catalog, songs_per_artist, excluded_terms, non_song_terms
    )
    unmatched = catalog.artists_without_songs(
        artists, catalog.get_latest_songs(raw_catalog)
    )
    corpus = get_corpus_table(output)
    run_concurrently(
        output.spark,
        lambda: corpus.upsert(songs),
        lambda: (output / "unmatched_artists").publish_table(unmatched),
    )
    return corpus.last_change().select(songs.columns).drop("fetched_at")


def rescreen_corpus(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    excluded_terms: Mapping[str, str] = EXCLUDED_TERMS,
    non_song_terms: Sequence[str] = NON_SONG_TERMS,
) -> DataFrame:
    """Apply new title filters to a collected corpus and report every change.

    The old corpus is the default result of `build_corpus`; it is written first if the output has no
    `corpus` yet. Songs that match the filters are deleted, and each artist's next-ranked songs are
    selected instead. All changes are applied in one upsert and published as `corpus_changes`.
    Returns each file in either corpus with its `action`: "kept", "removed", "added" or "replaced".
    """
    output = Output.at(spark, output_dir)
    corpus = get_corpus_table(output)
    artists = read_roster_artists(spark, input_dir)
    raw_catalog = read_table(spark, input_dir, "song_catalog")
    rescreened = catalog.get_latest_songs(raw_catalog, excluded_terms, non_song_terms)
    old_songs = materialize(
        catalog.build_corpus_entries(artists, catalog.get_latest_songs(raw_catalog)),
        "old-songs",
    )
    new_songs = materialize(
        catalog.build_corpus_entries(artists, rescreened), "new-songs"
    )
    if not corpus.exists():
        corpus.upsert(catalog.with_lyrics(old_songs, raw_catalog))

    old_id = F.col("old_song_id")
    new_id = F.col("song_id")
    action = F.when(new_id.isNull(), "removed").when(old_id.isNull(), "added")
    action = action.when(old_id != new_id, "replaced").otherwise("kept").alias("action")
    joined = old_songs.select(*CORPUS_KEY, new_id.alias("old_song_id")).join(
        new_songs, CORPUS_KEY, "full"
    )
    report = materialize(joined.select(*CORPUS_KEY, old_id, new_id, action), "actions")

    # Diff against the stored corpus so that a rerun does not fetch the same lyrics again.
    incoming = catalog.with_lyrics(
        corpus.changed_rows(new_songs, ["song_id", "fetched_at"]), raw_catalog
    )
    removed_keys = report.filter("action = 'removed'").select(CORPUS_KEY)
    corpus.upsert(
        incoming.unionByName(removed_keys, True), delete_where=new_id.isNull()
    )
    (output / "corpus_changes").publish_table(report.filter("action != 'kept'"))
    report_with_lyrics = report.join(
        corpus.read().select(*CORPUS_KEY, "artist", "lyrics"), CORPUS_KEY, "left"
    )
    return report_with_lyrics.select(
        *CORPUS_KEY, old_id, new_id, "artist", "lyrics", "action"
    )


def overwritten_songs(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the collected songs overwritten by a later song with the same genre and title."""
    songs = _read_current_songs(spark, input_dir)
    return catalog.find_overwritten_songs(
        catalog.select_roster_songs(read_roster_artists(spark, input_dir), songs)
    )


def collection_funnel(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return per-genre counts after each collection step, from artists to stored songs."""
    songs = _read_current_songs(spark, input_dir)
    return catalog.count_collection_steps(read_roster_artists(spark, input_dir), songs)


def flatten_lookup_songs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flatten nested lookup responses to one row per song, with its title and validation status."""
    return lookups.get_song_statuses(read_table(spark, input_dir, "artist_lookups"))


def save_lookup_songs(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save songs from lookup responses under their quoted titles, keeping the latest duplicate.

    Upserts the songs into the `corpus` table and publishes `failed_lookups` and `unsaved_songs`.
    Returns each saved song with `saves`, the number of writes to its key.
    """
    output = Output.at(spark, output_dir)
    responses = read_table(spark, input_dir, "artist_lookups")
    corpus = get_corpus_table(output)
    run_concurrently(
        spark,
        lambda: corpus.upsert(lookups.get_latest_saves(responses)),
        lambda: (output / "failed_lookups").publish_table(
            lookups.failed_lookups(responses)
        ),
        lambda: (output / "unsaved_songs").publish_table(
            lookups.get_invalid_songs(responses)
        ),
    )
    saved_songs = corpus.last_change().join(lookups.count_saves(responses), CORPUS_KEY)
    return saved_songs.select("genre", "song", "lookup_id", "artist", "lyrics", "saves")


def pending_lookups(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the roster artists that an interrupted collection run still has to look up.

    Publishes the list as `pending_lookups`, partitioned by genre.
    """
    responses = read_table(spark, input_dir, "artist_lookups")
    pending = lookups.get_pending_artists(
        read_roster_artists(spark, input_dir), responses
    )
    pending_output = Output.at(spark, output_dir) / "pending_lookups"
    path = pending_output.publish(partial(write_genre_table, pending))
    return read_genre_table(spark, path, pending.schema)


def refresh_corpus(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert newly fetched songs into the stored corpus.

    New and modified lyrics files are written to the `corpus` table first. The upsert then writes
    only the incoming songs and commits atomically. Returns the stored rows for the files and
    incoming songs, with the `action` applied to each in this run. Songs written only by an earlier
    run or another job stay in the table but are not returned.
    """
    corpus = get_corpus_table(Output.at(spark, output_dir))
    files = deduplicate_files(read_table(spark, input_dir, "lyric_files"))
    incoming = lookups.get_latest_saves(read_table(spark, input_dir, "artist_lookups"))
    file_ids = files.select(*CORPUS_KEY, "doc_id")
    incoming_keys = broadcast_if_small(
        incoming.select(CORPUS_KEY).join(file_ids, CORPUS_KEY, "left")
    )

    corpus_only_keys = None
    if corpus.exists():
        existing_keys = corpus.read().select(CORPUS_KEY)
        corpus_only_keys = broadcast_if_small(
            existing_keys.join(file_ids.union(incoming_keys), CORPUS_KEY, "left_anti")
        )
        overwritten_keys = broadcast_if_small(
            existing_keys.join(incoming_keys, CORPUS_KEY, "left_semi")
        )
        files = files.join(overwritten_keys, CORPUS_KEY, "left_anti")
    corpus.upsert(corpus.changed_rows(files, ["doc_id", "lyrics"]))
    corpus.upsert(incoming.join(incoming_keys, CORPUS_KEY))

    stored_songs = corpus.read().select(*CORPUS_KEY, "doc_id", "lyrics")
    if corpus_only_keys is not None:
        stored_songs = stored_songs.join(corpus_only_keys, CORPUS_KEY, "left_anti")
    action = (
        F.when(F.col("doc_id").isNull(), "inserted")
        .otherwise("replaced")
        .alias("action")
    )
    report = stored_songs.join(
        incoming_keys.select(*CORPUS_KEY, action), CORPUS_KEY, "left"
    )
    return report.fillna("kept", "action")


def export_corpus_tree(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the corpus to `song_files`, with one directory per genre and one file per song.

    Returns per-genre counts of `files` and `bytes` written and of `skipped` rows. Skipped rows are
    published as `skipped_songs` with their `reason`: "no_lyrics", "unsafe_name", or "superseded"
    by a later file with the same name.
    """
    output = Output.at(spark, output_dir)
    all_files = read_texts(spark, input_dir, "lyric_files").withColumn(
        "reason", file_skip_reason()
    )
    valid_files = deduplicate_files(all_files.filter(F.col("reason").isNull()))
    (output / "song_files").publish(partial(write_song_tree, valid_files))

    file_sizes = valid_files.select("doc_id", F.octet_length("lyrics").alias("bytes"))
    outcomes = all_files.select("doc_id", "genre", "song", "reason").join(
        file_sizes, "doc_id", "left"
    )
    outcomes = materialize(outcomes, "outcomes")
    is_skipped = F.col("bytes").isNull()
    skipped = outcomes.filter(is_skipped).drop("bytes").fillna("superseded", "reason")
    (output / "skipped_songs").publish_table(skipped)
    return outcomes.groupBy("genre").agg(
        F.count("bytes").alias("files"),
        F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes"),
        F.count_if(is_skipped).alias("skipped"),
    )


def import_corpus_tree(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the directory tree of song files at `input_dir` into the `corpus` table.

    Returns the imported songs, each with the genre taken from its directory.
    """
    corpus = get_corpus_table(Output.at(spark, output_dir))
    corpus.upsert(read_song_tree(spark, input_dir))
    return corpus.last_change().select("genre", "song", "lyrics")


def _read_current_songs(spark: SparkSession, input_dir: str) -> DataFrame:
    return catalog.get_latest_songs(read_table(spark, input_dir, "song_catalog"))
