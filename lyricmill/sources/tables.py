"""Schemas and I/O for the input tables, each a Parquet file or folder named `<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lyricmill.operators.partitioning import ROW_GROUP_BYTES, repartition_if_small
from lyricmill.session import get_task_slots

# The twelve columns of a feature file, in order.
FEATURE_COLUMNS = {
    "genre": "string",
    "song": "string",
    "group_no": "int",
    "lyric_lines": "string",
    "cleaned_lyrics": "string",
    "line_cnt": "int",
    "verse_chorus_cnt": "int",
    "pos_sentiment": "double",
    "neut_sentiment": "double",
    "neg_sentiment": "double",
    "total_sentiment": "double",
    "is_training": "int",
}


def feature_schema(*names: str) -> str:
    """Return the DDL schema for the named feature columns, or all twelve by default."""
    return ", ".join(
        f"{name} {FEATURE_COLUMNS[name]}" for name in names or FEATURE_COLUMNS
    )


SCHEMAS = {
    "pasted_lines": "list_id bigint, genre string, layout string, pos bigint, line string",
    "roster_files": "file_id bigint, file_path string, body string",
    "song_catalog": (
        "song_id bigint, artist string, title string, popularity bigint, lyrics string,"
        " fetched_at timestamp"
    ),
    "artist_lookups": (
        "lookup_id bigint, genre string, artist string,"
        " songs array<struct<heading: string, lyrics: string>>, finished_at timestamp"
    ),
    "lyric_files": "doc_id bigint, genre string, song string, lyrics string, saved_at timestamp",
    "song_features": f"row_id bigint, {feature_schema()}",
    "feature_csv_lines": "line_id bigint, line string",
    "prediction_log": (
        "example_id bigint, run_id bigint, model string, actual int, predicted int,"
        " scored_at timestamp"
    ),
    "genre_groups": "genre string, group_no int, report_name string",
    "stop_words": "word string",
    "noun_lexicon": "lemma string, irregular_forms array<string>",
    "sentiment_lexicon": "token string, kind string, weight double",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a new input table with its declared schema and read it back."""
    df.to(StructType.fromDDL(SCHEMAS[name])).write.parquet(f"{folder}/{name}.parquet")
    return read_table(df.sparkSession, folder, name)


def read_texts(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table for expensive text processing, repartitioning it if it is small.

    The first column must be a unique id.
    """
    df = read_table(spark, folder, name)
    return repartition_if_small(df, df.columns[0])


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table as a file stream, with about one row group per core in each batch."""
    reader = spark.readStream.schema(SCHEMAS[name])
    reader = reader.option(
        "maxBytesPerTrigger", get_task_slots(spark) * ROW_GROUP_BYTES
    )
    # The file source rejects a path to a single file, but accepts a glob that matches it.
    return reader.parquet(f"{folder}/{{{name}.parquet}}")
