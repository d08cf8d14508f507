"""Readers and writers for plain text files: one file per song, or one per pasted list."""

from __future__ import annotations

import itertools
import posixpath
import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lyricmill.functions.strings import (
    TEXT_SUFFIX,
    file_name,
    folder_name,
    text_file_stem,
)
from lyricmill.locations import Location
from lyricmill.operators.corpus import ROSTER_FOLDER
from lyricmill.operators.grouping import concat_ordered_per_key
from lyricmill.operators.joins import broadcast_if_small
from lyricmill.operators.pasted_lists import LINES_PER_CHUNK
from lyricmill.scratch import materialize
from lyricmill.session import get_target_partitions

# Songs with names that file systems reject are stored as JSON in this folder, under a hashed name.
_SIDE_FOLDER, _SIDE_SUFFIX = "long-names", ".json"
_MAX_FILE_NAME_BYTES = 255
_BYTE_ORDER_MARK = "\ufeff"


def read_whole_files(
    spark: SparkSession, folder: str, suffixes: Sequence[str] = (TEXT_SUFFIX,)
) -> DataFrame:
    """Recursively read non-empty files with a matching suffix as (path, text, saved_at)."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = reader.load(folder, pathGlobFilter="*{" + ",".join(suffixes) + "}")
    texts = files.filter(F.col("length") > 0).select(
        "path",
        F.col("content").cast("string").alias("text"),
        F.col("modificationTime").alias("saved_at"),
    )
    # Spark packs only a few dozen small files per task, so coalesce to avoid tiny output files.
    return texts.coalesce(get_target_partitions(spark))


def read_lines(
    spark: SparkSession, folder: str, suffix: str = TEXT_SUFFIX
) -> DataFrame:
    """Recursively read files as (path, line_no, line), numbering lines from 0 in each file.

    Lines end at LF, CR or CRLF. Large files are split into blocks, each with consecutive line ids.
    Only per-block counts are shuffled to compute the offsets that turn those ids into line numbers.
    """
    files = spark.read.text(
        folder, recursiveFileLookup=True, pathGlobFilter=f"*{suffix}"
    )
    lines_with_ids = files.select(
        F.col("_metadata.file_path").alias("uri"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("id"),
        F.col("value").alias("line"),
    )
    # Materialize because the ids are non-deterministic and could change on another scan.
    lines = materialize(lines_with_ids, "lines")
    block_key = ["uri", "block"]
    blocks = lines.groupBy(block_key).agg(
        F.count("*").alias("size"), F.min("id").alias("first_id")
    )
    start_line = F.sum("size").over(Window.partitionBy("uri").orderBy("block")) - F.col(
        "size"
    )
    # Escape plus signs, which are literal in a URI but which `url_decode` turns into spaces.
    path = F.url_decode(F.replace("uri", F.lit("+"), F.lit("%2B"))).alias("path")
    offsets = blocks.select(
        *block_key, path, (start_line - F.col("first_id")).alias("shift")
    )
    line_no = (F.col("id") + F.col("shift")).alias("line_no")
    return lines.join(broadcast_if_small(offsets), block_key).select(
        "path", line_no, "line"
    )


def read_list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read files named `<list_id>.txt` as (list_id, line_no, line)."""
    list_id = text_file_stem(F.col("path")).cast("bigint")
    return read_lines(spark, folder).select(list_id.alias("list_id"), "line_no", "line")


def write_list_files(lines: DataFrame, folder: str) -> None:
    """Write (list_id, pos, line) as one file `<list_id>.txt` per list, ordered by `pos`.

    Long lists are sorted and concatenated in parallel chunks, so the single task that writes each
    file only has to stream the chunks.
    """
    chunked_df = lines.withColumn("chunk", F.floor(F.col("pos") / LINES_PER_CHUNK))
    chunks = concat_ordered_per_key(
        chunked_df, ["list_id", "chunk"], ["pos"], "line", "\n"
    )
    file_chunks = (
        chunks.repartition("list_id")
        .sortWithinPartitions("list_id", "chunk")
        .select(
            F.concat(F.col("list_id").cast("string"), F.lit(TEXT_SUFFIX)).alias("path"),
            F.concat("line", F.lit("\n")).alias("text"),
        )
    )
    write_files(file_chunks, folder, protect_first_character=True)


def read_song_tree(
    spark: SparkSession, root: str, excluded_folders: Sequence[str] = (ROSTER_FOLDER,)
) -> DataFrame:
    """Read a tree of `<genre>/<song>.txt` files as (genre, song, lyrics, path, saved_at).

    Empty files, and files or folders whose name starts with a dot or underscore, are skipped.
    """
    path, text = F.col("path"), F.col("text")
    text_record = F.struct(
        folder_name(path).alias("genre"),
        file_name(path).alias("song"),
        text.alias("lyrics"),
    )
    is_text_file = path.endswith(TEXT_SUFFIX)
    json_record = F.from_json(text, "genre string, song string, lyrics string")
    files = read_whole_files(spark, root, (TEXT_SUFFIX, _SIDE_SUFFIX))
    song_columns = F.inline(
        F.array(F.when(is_text_file, text_record).otherwise(json_record))
    )
    songs = files.select(song_columns, path, "saved_at")
    is_song = F.col("song").endswith(TEXT_SUFFIX) & (F.col("lyrics") != "")
    is_song &= is_text_file | path.endswith(_side_path())
    is_hidden = F.col("genre").rlike(r"\A[._]") | F.col("song").rlike(r"\A[._]")
    return songs.filter(
        is_song & ~is_hidden & ~F.col("genre").isin(list(excluded_folders))
    )


def file_skip_reason() -> Column:
    """Return the skip reason for a (genre, song, lyrics) row: "no_lyrics", "unsafe_name" or null."""

    def is_unsafe(name: str) -> Column:
        return F.col(name).rlike("[/:]") | F.col(name).isin("", ".", "..")

    reason = F.when(F.col("lyrics").isNull(), "no_lyrics")
    return reason.when(is_unsafe("genre") | is_unsafe("song"), "unsafe_name")


def write_song_tree(songs: DataFrame, root: str) -> None:
    """Write (genre, song, lyrics), one row per genre and song, as `<genre>/<song>` files.

    Rows with a `file_skip_reason` are skipped. If a name is too long for a file system or contains
    a null character, the song goes to `long-names/<hash>.json`, which `read_song_tree` restores.
    """

    def is_valid_name(name: str) -> Column:
        return (F.octet_length(name) <= _MAX_FILE_NAME_BYTES) & ~F.col(name).contains(
            "\0"
        )

    has_valid_names = is_valid_name("genre") & is_valid_name("song")
    path = F.when(has_valid_names, F.concat_ws("/", "genre", "song")).otherwise(
        _side_path()
    )
    json_record = F.to_json(F.struct("genre", "song", "lyrics"))
    text = F.when(has_valid_names, F.col("lyrics")).otherwise(json_record)
    writable_df = songs.filter(file_skip_reason().isNull())
    write_files(writable_df.select(path.alias("path"), text.alias("text")), root)


def write_files(
    file_chunks: DataFrame, root: str, protect_first_character: bool = False
) -> None:
    """Write consecutive (path, text) rows with the same path as one file, from the executors.

    Spark's built-in writers cannot set file names. Each file is written under a hidden temporary
    name and then moved into place, so a retried or speculative task cannot leave a partial file.

    Line readers treat a leading U+FEFF as a byte order mark (BOM) and strip it. With
    `protect_first_character`, a file starting with that character gets an extra BOM to preserve it.
    """
    uri = Location(file_chunks.sparkSession, root).uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(uri)
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        temp_name = f".{uuid.uuid4().hex}.draft"
        created_folders = set()
        for path, file_rows in itertools.groupby(rows, key=lambda row: row[0]):
            folder = posixpath.dirname(f"{base_path}/{path}")
            if folder not in created_folders:
                fs.create_dir(folder)
                created_folders.add(folder)
            with fs.open_output_stream(
                f"{folder}/{temp_name}", compression=None
            ) as stream:
                for index, (_, text) in enumerate(file_rows):
                    if (
                        protect_first_character
                        and not index
                        and text[:1] == _BYTE_ORDER_MARK
                    ):
                        stream.write(_BYTE_ORDER_MARK.encode())
                    stream.write(text.encode())
            fs.move(f"{folder}/{temp_name}", f"{base_path}/{path}")
        return iter(())

    file_chunks.mapInArrow(write_partition, file_chunks.schema).count()
    Location(file_chunks.sparkSession, f"{root}/_SUCCESS").write_text("")


def _side_path() -> Column:
    digest = F.sha2(F.concat_ws("/", "genre", "song"), 256)
    return F.concat(F.lit(f"{_SIDE_FOLDER}/"), digest, F.lit(_SIDE_SUFFIX))
