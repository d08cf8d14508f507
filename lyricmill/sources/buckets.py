"""Parquet folders that are bucketed and sorted by a key to avoid shuffles in joins."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lyricmill.functions.arrays import array_literal
from lyricmill.locations import Location

# Enough candidates that every bucket almost certainly has a label that hashes to it.
_CANDIDATES_PER_BUCKET = 32


@dataclass(frozen=True)
class BucketLayout:
    """Bucketing spec for a folder. Files are the only state; no persistent metastore is needed."""

    schema: str
    key: str
    buckets: int

    @classmethod
    def of(cls, df: DataFrame, key: str, num_buckets: int) -> BucketLayout:
        """Create a layout from a DataFrame's schema."""
        schema = ", ".join(f"{name} {data_type}" for name, data_type in df.dtypes)
        return cls(schema, key, num_buckets)

    def write(self, df: DataFrame, path: str) -> None:
        """Write one sorted file per bucket into a new folder."""
        self.write_in_place(df.repartition(self.buckets, self.key), path)

    def write_in_place(self, df: DataFrame, path: str) -> None:
        """Write one file per task and bucket, without a shuffle. Best for a few large rows."""
        spark = df.sparkSession
        writer = df.write.bucketBy(self.buckets, self.key).sortBy(self.key)
        with _temp_external_table(spark) as table_name:
            location = Location(spark, path).absolute()
            writer.saveAsTable(table_name, "parquet", path=location, compression="zstd")

    def store(self, df: DataFrame, path: str, in_place: bool = False) -> DataFrame:
        """Write a DataFrame and read it back as a bucketed table."""
        (self.write_in_place if in_place else self.write)(df, path)
        return self.read(df.sparkSession, path)

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read a folder, exposing its bucketing to the optimizer."""
        location = (
            Location(spark, path).absolute().replace("\\", "\\\\").replace("'", "\\'")
        )
        with _temp_external_table(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({self.schema}) USING parquet CLUSTERED BY ({self.key})"
                f" SORTED BY ({self.key}) INTO {self.buckets} BUCKETS LOCATION '{location}'"
            )
            return spark.table(table_name)


def bucket_label(spark: SparkSession, num_buckets: int, *key: str) -> Column:
    """Hash rows by `key` into evenly sized groups whose labels each map to a distinct bucket.

    Consecutive labels would cause hash collisions and leave about a third of the buckets empty.
    """
    candidates = spark.range(num_buckets * _CANDIDATES_PER_BUCKET, numPartitions=1)
    label = F.col("id").cast("int")
    min_labels = candidates.groupBy(F.pmod(F.hash(label), F.lit(num_buckets))).agg(
        F.min(label)
    )
    labels = sorted(min_label for _, min_label in min_labels.collect())
    label_index = F.pmod(F.xxhash64(*key), F.lit(len(labels))).cast("int")
    return array_literal(labels, "array<int>")[label_index]


@contextmanager
def _temp_external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary table name and drop the table on exit. External table files are kept."""
    table_name = f"lyricmill_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
