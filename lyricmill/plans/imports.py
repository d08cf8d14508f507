"""Import raw files or the output of an upstream job as input tables.

These jobs read the source files from the input directory and write `<table>.parquet` to the output
directory. Existing tables are never overwritten. IDs are row indexes in sort order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lyricmill.functions.strings import TEXT_SUFFIX, folder_name, text_file_stem
from lyricmill.operators.ranking import with_position
from lyricmill.scratch import materialize
from lyricmill.sources.feature_csv import parse_feature_lines
from lyricmill.sources.genre_folders import is_partitioned_by_genre, read_genre_lines
from lyricmill.sources.outputs import Output
from lyricmill.sources.stored_tables import CORPUS_KEY, get_corpus_table
from lyricmill.sources.tables import write_table
from lyricmill.sources.text_files import read_lines, read_song_tree, read_whole_files

__all__ = [
    "import_pasted_lists",
    "import_roster_files",
    "import_lyric_files",
    "import_stored_corpus",
    "import_feature_csv",
]


def import_pasted_lists(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Create the `pasted_lines` table from files named `<layout>/<genre>.txt`."""
    lines = read_lines(spark, input_dir)
    list_ids = _with_row_index(lines.select("path").distinct(), ["path"], "list_id")
    path = F.col("path")
    metadata_cols = {
        "genre": text_file_stem(path),
        "layout": folder_name(path),
        "pos": F.col("line_no"),
    }
    return write_table(
        lines.join(list_ids, "path").withColumns(metadata_cols),
        output_dir,
        "pasted_lines",
    )


def import_roster_files(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Create the `roster_files` table from comma-separated artist files named `<genre>.txt`.

    The input may also be a published version of `pasted_names`, `rosters` or `roster_export`, in
    which case each line is treated as a file.
    """
    if is_partitioned_by_genre(spark, input_dir):
        lines = read_genre_lines(spark, input_dir, "body")
        files = lines.withColumn("file_path", F.concat("genre", F.lit(TEXT_SUFFIX)))
    else:
        raw_files = read_whole_files(spark, input_dir)
        files = raw_files.withColumnsRenamed({"path": "file_path", "text": "body"})
    files_with_sort_key = files.withColumn(
        "first_name", F.substring_index("body", ",", 1)
    )
    indexed_files = _with_row_index(
        files_with_sort_key, ["file_path", "first_name"], "file_id"
    )
    return write_table(indexed_files, output_dir, "roster_files")


def import_lyric_files(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Create the `lyric_files` table from a directory tree of `<genre>/<song>.txt` files."""
    songs = _with_row_index(
        read_song_tree(spark, input_dir), ["genre", "song", "path"], "doc_id"
    )
    return write_table(songs, output_dir, "lyric_files")


def import_stored_corpus(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Create the `lyric_files` table from the `corpus` in a collection job's output directory."""
    corpus = get_corpus_table(Output(spark, input_dir))
    if not corpus.exists():
        raise FileNotFoundError(f"no corpus in {input_dir}")
    songs = with_position(corpus.read(), CORPUS_KEY, name="doc_id")
    saved_at = F.coalesce("finished_at", F.current_timestamp())
    return write_table(
        songs.withColumn("saved_at", saved_at), output_dir, "lyric_files"
    )


def import_feature_csv(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Create the `feature_csv_lines` and `song_features` tables from twelve-column CSV files.

    Returns `song_features`, which contains only the valid lines. Use `load_feature_csv` to see why
    the others were rejected.
    """
    raw_lines = read_lines(spark, input_dir, ".csv")
    indexed_lines = with_position(raw_lines, ["path", "line_no"], name="line_id")
    lines = write_table(indexed_lines, output_dir, "feature_csv_lines")
    valid_rows = parse_feature_lines(lines).filter(F.col("status") == "ok")
    return write_table(
        valid_rows.withColumnRenamed("line_id", "row_id"), output_dir, "song_features"
    )


def _with_row_index(rows: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    return with_position(materialize(rows, "imported"), order, name=name)
