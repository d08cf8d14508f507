"""Streaming ingestion of roster names, each artist's top songs and the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lyricmill.operators import catalog, lookups, rosters
from lyricmill.session import run_concurrently
from lyricmill.sources.outputs import Output
from lyricmill.sources.stored_tables import AppendTable, KeyedTable, get_corpus_table
from lyricmill.sources.tables import stream_table
from lyricmill.streaming.runs import run_available_now, build_deduplicating_writer

__all__ = ["stream_roster_names", "stream_top_songs", "stream_corpus_upsert"]

_SONG_STATE_SCHEMA = (
    "song_id bigint, fetched_at timestamp, artist_key string, verdict string, popularity bigint,"
    " previous_key string"
)
_RANKING_SCHEMA = "artist_key string, songs array<struct<song_rank: int, song_id: bigint, popularity: bigint>>"
_FAILED_LOOKUPS_SCHEMA = (
    "lookup_id bigint, genre string, artist string, finished_at timestamp"
)
_UNSAVED_SONGS_SCHEMA = "lookup_id bigint, song_rank int, genre string, artist string, title string, status string"


def stream_roster_names(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate roster names as artist files arrive, emitting each new name once.

    Appends to the Parquet table `roster_names`. The streaming state holds all names seen so far.
    """
    output = Output.at(spark, output_dir)
    table = AppendTable(output / "roster_names", "genre string, artist string")
    files = rosters.filter_roster_files(stream_table(spark, input_dir, "roster_files"))
    names = rosters.explode_normalized_names(files, "body")
    run_available_now(
        build_deduplicating_writer(names, table, table.append), output, "roster_names"
    )
    return table.read()


def stream_top_songs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    limit: int = catalog.SONGS_PER_ARTIST,
) -> DataFrame:
    """Update each artist's most popular songs from catalog fetches, which may be late or duplicated.

    A newer fetch can demote a song or reassign it to another artist, which promotes the next best
    song. `song_states` therefore keeps the latest fetch of every song, without its lyrics. Each
    batch re-ranks only the artists who gained, lost or changed a song and upserts into `top_songs`.
    """
    output = Output.at(spark, output_dir)
    state_table = KeyedTable(output / "song_states", _SONG_STATE_SCHEMA, ["song_id"])
    ranking_table = KeyedTable(output / "top_songs", _RANKING_SCHEMA, ["artist_key"])

    def update_rankings(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = state_table.newer_rows(
            catalog.get_latest_songs(batch_df), ["fetched_at"]
        )
        changes_df = updates_df.withColumn("previous_key", F.col("stored.artist_key"))
        state_table.upsert(changes_df, batch_id=batch_id)

        artist_keys = F.explode(F.array("artist_key", "previous_key")).alias(
            "artist_key"
        )
        affected_artists = (
            state_table.last_change().select(artist_keys).dropna().distinct()
        )
        songs = state_table.read_matching(affected_artists)
        entry = F.struct("song_rank", "song_id", "popularity")
        top_by_artist = catalog.top_songs(songs, limit).groupBy("artist_key")
        rankings = affected_artists.join(
            top_by_artist.agg(F.collect_list(entry).alias("songs")),
            "artist_key",
            "left",
        )
        ranking_table.upsert(rankings, F.col("songs").isNull(), batch_id)

    catalog_stream = stream_table(spark, input_dir, "song_catalog")
    run_available_now(
        catalog_stream.writeStream.foreachBatch(update_rankings), output, "top_songs"
    )
    return ranking_table.read().select("artist_key", F.inline("songs"))


def stream_corpus_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert songs into the corpus as lookup results arrive, keeping the latest result per song.

    Merges into the tables `corpus`, `failed_lookup_log` and `unsaved_song_log`.
    A late result is still applied to keys that no newer result has written.
    """
    output = Output.at(spark, output_dir)
    lookup_stream = stream_table(spark, input_dir, "artist_lookups")
    corpus = get_corpus_table(output)
    failed_log = KeyedTable(
        output / "failed_lookup_log", _FAILED_LOOKUPS_SCHEMA, ["lookup_id"]
    )
    unsaved_log = KeyedTable(
        output / "unsaved_song_log", _UNSAVED_SONGS_SCHEMA, ["lookup_id", "song_rank"]
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = corpus.newer_rows(
            lookups.get_latest_saves(batch_df), lookups.SAVE_ORDER
        )
        run_concurrently(
            spark,
            lambda: corpus.upsert(updates_df, batch_id=batch_id),
            lambda: failed_log.upsert(
                lookups.failed_lookups(batch_df), batch_id=batch_id
            ),
            lambda: unsaved_log.upsert(
                lookups.get_invalid_songs(batch_df), batch_id=batch_id
            ),
        )

    run_available_now(
        lookup_stream.writeStream.foreachBatch(upsert_batch), output, "corpus"
    )
    return corpus.read().select("genre", "song", "lookup_id", "lyrics")
