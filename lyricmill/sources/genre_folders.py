"""Read and write tables and text files partitioned by genre into `genre=<name>` folders.

Each task writes its own rows, so a large genre is spread over many files and is never
bottlenecked on a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lyricmill.locations import Location
from lyricmill.sources.text_files import write_files

# Spark's partition name for an empty value, and the characters it escapes in other values.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_ESCAPED_CHARS_PATTERN = r"""[\x00-\x1F"#%'*/:=?\\\x7F{\[\]^]"""


def is_partitioned_by_genre(spark: SparkSession, path: str) -> bool:
    """Return whether a folder contains at least one genre partition."""
    return any(name.startswith("genre=") for name in Location(spark, path).names())


def write_genre_table(rows: DataFrame, path: str) -> None:
    """Write Parquet partitioned by genre."""
    rows.write.partitionBy("genre").parquet(path)


def read_genre_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of `write_genre_table`. Filtering on `genre` enables partition pruning."""
    return _restore_genre(spark.read.schema(schema).parquet(path)).select(schema.names)


def write_genre_lines(rows: DataFrame, column: str, path: str) -> None:
    """Write each value of a string column as a line of UTF-8 text, partitioned by genre."""
    rows.select("genre", column).write.partitionBy("genre").text(path)


def read_genre_lines(spark: SparkSession, path: str, column: str) -> DataFrame:
    """Read `write_genre_lines` output as (genre, `column`), taking the genre from the path."""
    return _read_text(spark, path, lineSep="\n").select(
        "genre", F.col("value").alias(column)
    )


def write_genre_parts(parts: DataFrame, path: str) -> None:
    """Write (genre, part_no, text) as numbered files that concatenate to each genre's text."""

    def escape(character: Column) -> Column:
        percent_encoded = F.concat(F.lit("%"), F.hex(character))
        return F.when(
            character.rlike(_ESCAPED_CHARS_PATTERN), percent_encoded
        ).otherwise(character)

    escaped_genre = F.array_join(F.transform(F.split("genre", ""), escape), "")
    partition_value = F.when(F.col("genre") == "", _HIVE_DEFAULT_PARTITION).otherwise(
        escaped_genre
    )
    file_path = F.format_string("genre=%s/part-%09d.txt", partition_value, "part_no")
    write_files(parts.select(file_path.alias("path"), "text"), path)


def read_genre_parts(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of `write_genre_parts`, taking the genre and part number from the path."""
    part_no = F.regexp_extract("file_name", "[0-9]+", 0).cast("bigint").alias("part_no")
    files = _read_text(spark, path, wholetext=True)
    return files.select("genre", part_no, F.col("value").alias("text"))


def _read_text(spark: SparkSession, path: str, **options) -> DataFrame:
    schema = "value string, genre string"
    if not is_partitioned_by_genre(spark, path):
        return spark.createDataFrame([], f"{schema}, file_name string")
    files = spark.read.schema(schema).text(path, **options)
    return _restore_genre(files.select("*", "_metadata.file_name"))


def _restore_genre(rows: DataFrame) -> DataFrame:
    """Restore empty partition values, which Spark reads as null. Stored genres are never null."""
    return rows.withColumn("genre", F.coalesce("genre", F.lit("")))
