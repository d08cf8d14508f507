"""Jobs that build one roster per genre from pasted and manually maintained artist lists."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lyricmill.operators import pasted_lists, rosters
from lyricmill.operators.ranking import with_position
from lyricmill.scratch import materialize
from lyricmill.session import run_concurrently
from lyricmill.sources.genre_folders import (
    read_genre_parts,
    write_genre_lines,
    write_genre_parts,
)
from lyricmill.sources.outputs import Output
from lyricmill.sources.stored_tables import KeyedTable
from lyricmill.sources.tables import read_table

__all__ = [
    "clean_pasted_lists",
    "pasted_list_summary",
    "read_rosters",
    "curate_rosters",
    "export_rosters",
    "roster_duplicate_report",
    "merge_pasted_names",
    "cross_genre_artists",
]


def clean_pasted_lists(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse artist lists pasted from web pages, in five layouts, into per-genre name files.

    Publishes `pasted_names` (text, one name per line), `unknown_layouts` (unparseable lines) and
    `pasted_name_counts`. Returns each raw name with its source list and position.
    """
    output = Output.at(spark, output_dir)
    lines = read_table(spark, input_dir, "pasted_lines")
    names = pasted_lists.extract_names(lines)
    unparsed_lines = pasted_lists.filter_unknown_layout_lines(lines)
    run_concurrently(
        spark,
        lambda: (output / "pasted_names").publish(
            partial(write_genre_lines, names, "artist")
        ),
        lambda: (output / "unknown_layouts").publish_table(unparsed_lines),
        lambda: (output / "pasted_name_counts").publish_table(
            pasted_lists.count_names(lines)
        ),
    )
    return names


def pasted_list_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize each pasted list in ordered chunks: line count, name count and names."""
    return pasted_lists.summarize_lists(read_table(spark, input_dir, "pasted_lines"))


def read_rosters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Split comma-separated roster files into raw entries, taking the genre from the file name.

    `item_no` is an entry's position within its file, and `pos` is its position within its genre.
    """
    entries = rosters.explode_roster_entries(
        read_table(spark, input_dir, "roster_files")
    )
    indexed_entries = with_position(
        entries, ["file_id", "item_no"], ["genre"], name="pos"
    )
    return indexed_entries.select("file_id", "item_no", "genre", "pos", "artist")


def curate_rosters(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Normalize the manually maintained artist files and write one deduplicated roster per genre.

    Publishes `rosters` (one folder per genre, whose numbered parts form one comma-separated line),
    `roster_duplicates` (counts before and after deduplication) and `curated_names`, the returned
    (genre, artist, mentions) rows.
    """
    output = Output.at(spark, output_dir)
    files = read_table(spark, input_dir, "roster_files")
    names = (output / "curated_names").publish_table(rosters.deduplicate_names(files))
    report = rosters.build_duplicate_report(files, names)
    write_rosters = partial(write_genre_parts, rosters.build_roster_parts(names))
    run_concurrently(
        spark,
        lambda: (output / "rosters").publish(write_rosters),
        lambda: (output / "roster_duplicates").publish_table(report),
    )
    return names


def read_published_roster_entries(output: Output) -> DataFrame:
    """Read the (genre, artist) entries of the latest rosters published by `curate_rosters`."""
    parts = rosters.strip_part_terminators(
        read_genre_parts(output.spark, (output / "rosters").current())
    )
    return parts.select("genre", F.explode(F.split("roster", ",")).alias("artist"))


def export_rosters(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each genre's curated artists as one comma-separated line, and read its parts back.

    Like the rosters of `curate_rosters`, `roster_export` uses part files regardless of size.
    Returns (genre, part_no, artists, roster); joining the parts with commas in ascending order
    reconstructs the line.
    """
    curated = rosters.deduplicate_names(read_table(spark, input_dir, "roster_files"))
    write = partial(
        write_genre_parts, rosters.build_roster_parts(materialize(curated, "names"))
    )
    path = (Output.at(spark, output_dir) / "roster_export").publish(write)
    parts = rosters.strip_part_terminators(read_genre_parts(spark, path))
    artist_count = (F.regexp_count("roster", F.lit(",")).cast("long") + 1).alias(
        "artists"
    )
    return parts.select("genre", "part_no", artist_count, "roster")


def roster_duplicate_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each genre's roster name count before and after deduplication."""
    files = read_table(spark, input_dir, "roster_files")
    return rosters.build_duplicate_report(files, rosters.deduplicate_names(files))


def merge_pasted_names(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge names from newly pasted lists into the stored rosters without creating duplicates.

    Inserts only missing names into the `merged_rosters` table, so reruns are idempotent. Returns
    every stored name with `is_new` (true if it came from a pasted list) and its `pasted_mentions`
    count.
    """
    key = ["genre", "artist"]
    schema = "genre string, artist string, is_new boolean"
    table = KeyedTable(
        Output.at(spark, output_dir) / "merged_rosters", schema, key, by_genre=True
    )
    curated = rosters.deduplicate_names(read_table(spark, input_dir, "roster_files"))
    names = pasted_lists.extract_names(read_table(spark, input_dir, "pasted_lines"))
    pasted_counts = rosters.count_mentions(names, "artist")

    table.insert_missing(curated.withColumn("is_new", F.lit(False)))
    table.insert_missing(pasted_counts.withColumn("is_new", F.lit(True)))
    mentions = F.coalesce("mentions", F.lit(0)).alias("pasted_mentions")
    return (
        table.read().join(pasted_counts, key, "left").select(*key, "is_new", mentions)
    )


def cross_genre_artists(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find artists on multiple genres' rosters, whose songs would get conflicting labels."""
    groups = read_table(spark, input_dir, "genre_groups")
    return rosters.find_multi_genre_artists(
        read_roster_artists(spark, input_dir), groups
    )


def read_roster_artists(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the distinct artist keys from each genre's roster files."""
    files = read_table(spark, input_dir, "roster_files")
    return rosters.aggregate_roster_artists(rosters.explode_roster_entries(files))
