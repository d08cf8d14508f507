"""Manually maintained artist lists: `<genre>.txt` files loaded as (file_id, file_path, body) rows.

Curation parses a body leniently into *names*, delimited by commas or line breaks. Collection parses
it strictly into *entries*, delimited by commas only, and matches them on artist key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lyricmill.functions.names import artist_key, normalize_name, split_name_list
from lyricmill.functions.strings import TEXT_SUFFIX, text_file_stem
from lyricmill.operators.grouping import concat_ordered_per_key
from lyricmill.operators.joins import broadcast_if_small
from lyricmill.operators.ranking import with_position

NAMES_PER_PART = 100_000


def filter_roster_files(files: DataFrame) -> DataFrame:
    """Filter to roster files and derive `genre` from the file name."""
    path = F.col("file_path")
    return files.filter(path.endswith(TEXT_SUFFIX)).withColumn(
        "genre", text_file_stem(path)
    )


def explode_normalized_names(
    texts: DataFrame, column: str, tidy: bool = False
) -> DataFrame:
    """Explode a column of name lists into normalized (genre, artist) rows, keeping duplicates.

    If `tidy` is set, also trim the names and drop empty ones.
    """
    items = texts.select(
        "genre", F.explode(split_name_list(F.col(column))).alias("item")
    )
    name = artist_key(F.col("item")) if tidy else normalize_name(F.col("item"))
    names = items.select("genre", name.alias("artist"))
    return names.filter(F.col("artist") != "") if tidy else names


def count_mentions(texts: DataFrame, column: str, tidy: bool = False) -> DataFrame:
    """Count each name from `explode_normalized_names`, returning (genre, artist, mentions)."""
    names = explode_normalized_names(texts, column, tidy)
    return names.groupBy("genre", "artist").agg(F.count("*").alias("mentions"))


def deduplicate_names(files: DataFrame, tidy: bool = False) -> DataFrame:
    """Deduplicate names within each genre, returning (genre, artist, mentions)."""
    return count_mentions(filter_roster_files(files), "body", tidy)


def build_duplicate_report(files: DataFrame, deduplicated: DataFrame) -> DataFrame:
    """Report each genre's file count and its name counts before and after `deduplicate_names`."""
    file_counts = (
        filter_roster_files(files).groupBy("genre").agg(F.count("*").alias("files"))
    )
    name_counts = deduplicated.groupBy("genre").agg(
        F.sum("mentions").alias("names_before"), F.count("*").alias("names_after")
    )
    report = file_counts.join(name_counts, "genre", "left").fillna(0)
    return report.withColumn("duplicates", F.col("names_before") - F.col("names_after"))


def build_roster_parts(
    names: DataFrame, names_per_part: int = NAMES_PER_PART
) -> DataFrame:
    """Serialize each genre's distinct names as one comma-separated line, split into parts.

    Returns (genre, part_no, text), with names in code-point order. Each part ends with a comma,
    except the last, which ends with a newline. Parts of a long roster are built by separate tasks.
    """
    genre_counts = broadcast_if_small(names.groupBy("genre").count())
    ranked = with_position(names.select("genre", "artist"), ["artist"], ["genre"])
    terminator = F.when(F.col("position") + 1 < F.col("count"), ",").otherwise("\n")
    items = ranked.join(genre_counts, "genre").select(
        "genre",
        "position",
        F.floor(F.col("position") / names_per_part).alias("part_no"),
        F.concat("artist", terminator).alias("text"),
    )
    return concat_ordered_per_key(items, ["genre", "part_no"], ["position"], "text", "")


def strip_part_terminators(parts: DataFrame) -> DataFrame:
    """Replace `text` from `build_roster_parts` with `roster`, removing the trailing delimiter."""
    return parts.withColumn("roster", F.left("text", F.length("text") - 1)).drop("text")


def explode_roster_entries(files: DataFrame) -> DataFrame:
    """Explode rosters into raw comma-separated entries, as (file_id, genre, item_no, artist)."""
    items = F.posexplode(F.split("body", ",")).alias("item_no", "artist")
    return filter_roster_files(files).select("file_id", "genre", items)


def aggregate_roster_artists(
    entries: DataFrame, order: Sequence[str] = ("file_id", "item_no")
) -> DataFrame:
    """Aggregate entries to one row per genre and non-empty `artist_key`.

    `mentions` is the entry count and `last_entry` holds the `order` columns of the last entry.
    """
    keyed = entries.withColumn("artist_key", artist_key(F.col("artist")))
    return (
        keyed.filter(F.col("artist_key") != "")
        .groupBy("genre", "artist_key")
        .agg(
            F.count("*").alias("mentions"), F.max(F.struct(*order)).alias("last_entry")
        )
    )


def find_multi_genre_artists(artists: DataFrame, genre_groups: DataFrame) -> DataFrame:
    """Return artists listed under multiple genres, with their genres and distinct group count.

    Expects `artists` from `aggregate_roster_artists`.
    """
    labelled = artists.join(genre_groups.select("genre", "group_no"), "genre", "left")
    by_artist = labelled.groupBy("artist_key").agg(
        F.count("*").alias("genre_count"),
        F.array_join(F.sort_array(F.collect_list("genre")), ",").alias("genres"),
        F.size(F.collect_set("group_no")).cast("bigint").alias("group_count"),
    )
    return by_artist.filter(F.col("genre_count") > 1)


def audit_artists(predictions: DataFrame, roster_artists: DataFrame) -> DataFrame:
    """Compare the `predicted` groups of each artist's songs with their roster `group_no` values.

    Returns:
        One row per `artist_key` with the song count (`songs`), the most frequent prediction
        (`predicted`, smallest on ties) and its count (`votes_for`), the number of roster groups
        (`group_count`), the number of songs predicted as any of those groups (`agreeing_songs`),
        and a `verdict`: "unlisted", "no_group", "confirmed" or "contradicted".
    """
    valid_predictions = predictions.dropna(subset="predicted")
    votes = valid_predictions.groupBy("artist_key", "predicted").agg(
        F.count("*").alias("votes")
    )
    roster_groups = roster_artists.groupBy("artist_key").agg(
        F.collect_set("group_no").alias("groups")
    )
    matches_roster = F.array_contains("groups", F.col("predicted"))
    top_prediction = F.min(F.struct(-F.col("votes"), "predicted"))["predicted"]
    by_artist = votes.join(roster_groups, "artist_key", "left").groupBy("artist_key")
    by_artist = by_artist.agg(
        F.sum("votes").alias("songs"),
        top_prediction.alias("predicted"),
        F.max("votes").alias("votes_for"),
        F.coalesce(F.max(F.array_size("groups")), F.lit(0))
        .cast("bigint")
        .alias("group_count"),
        F.sum(F.when(matches_roster, F.col("votes")).otherwise(0)).alias(
            "agreeing_songs"
        ),
        F.first("groups").alias("groups"),
    )
    verdict = F.when(F.isnull("groups"), "unlisted").when(
        F.col("group_count") == 0, "no_group"
    )
    verdict = verdict.when(matches_roster, "confirmed").otherwise("contradicted")
    return by_artist.withColumn("verdict", verdict).drop("groups")
