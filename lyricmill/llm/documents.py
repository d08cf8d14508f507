"""Corpus table readers and the document normalization shared by all operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lyricmill.operators.joins import broadcast_if_small
from lyricmill.operators.partitioning import repartition_if_small

# Word separators, for use inside a regex character class.
WHITE_SPACE = r"\x20\x09-\x0D"

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20


def read_corpus_table(
    spark: SparkSession, corpus_dir: str, table_name: str
) -> DataFrame:
    """Read `documents`, `pages`, `conversations`, `labels` or `benchmark` with all its columns."""
    return spark.read.parquet(f"{corpus_dir}/{table_name}.parquet")


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Deduplicate rows by `key`, keeping all columns.

    Rows with a null key are dropped. Among rows with the same key, the one with the greatest value
    in `content_col` is kept. Duplicate detection reads only the key column, and other columns are
    shuffled only for duplicate keys.
    """
    df = df.filter(F.col(key).isNotNull())
    duplicate_keys_df = (
        df.select(key).groupBy(key).count().filter("count > 1").select(key)
    )
    if duplicate_keys_df.isEmpty():
        return df
    duplicate_keys_df = broadcast_if_small(duplicate_keys_df)
    row_struct = F.struct(*_quoted_columns(df))
    sort_key = F.struct(text_or_empty(content_col), F.to_json(row_struct))
    deduplicated_df = (
        df.join(duplicate_keys_df, key, "left_semi")
        .groupBy(key)
        .agg(F.max_by(row_struct, sort_key))
    )
    unique_df = df.join(duplicate_keys_df, key, "left_anti").select(
        *_quoted_columns(df)
    )
    return unique_df.union(deduplicated_df.toDF("key", "row").select("row.*"))


def select_document_texts(documents_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select `doc_id`, a non-null `text` and `extra_cols`, with one row per document.

    Small inputs are repartitioned for parallelism. Also sets the session's Arrow batch size to 4 MB
    unless it is already configured: with long texts, Spark's default batch size costs hundreds of
    megabytes of off-heap memory per executor.
    """
    if documents_df.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        documents_df.sparkSession.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    columns = (
        F.col("doc_id").cast("long"),
        text_or_empty("text").alias("text"),
        *extra_cols,
    )
    return repartition_if_small(
        deduplicate_by_key(documents_df).select(*columns), "doc_id"
    )


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def exclude_documents(documents_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Deduplicate documents by `doc_id` and drop those in `rejected_df`, keeping all columns."""
    rejected_ids_df = broadcast_if_small(rejected_df.select("doc_id"))
    return (
        deduplicate_by_key(documents_df)
        .join(rejected_ids_df, "doc_id", "left_anti")
        .select(*_quoted_columns(documents_df))
    )


def split_by_id_range(documents_df: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split documents into at most `num_batches` similarly sized, ascending `doc_id` ranges."""
    doc_id = F.col("doc_id")
    boundaries = []
    if num_batches > 1:
        quantiles = [index / num_batches for index in range(1, num_batches)]
        boundaries = sorted(
            set(
                documents_df.agg(F.percentile_approx(doc_id, quantiles)).first()[0]
                or ()
            )
        )
    lower_filters = [F.lit(True), *(doc_id > boundary for boundary in boundaries)]
    upper_filters = [*(doc_id <= boundary for boundary in boundaries), F.lit(True)]
    return [
        documents_df.filter(lower & upper)
        for lower, upper in zip(lower_filters, upper_filters)
    ]


def document_fold(num_folds: int = 5) -> Column:
    """Assign a fold from the CRC-32 of `doc_id` as a string, so it is reproducible in any tool."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def _quoted_columns(df: DataFrame) -> list[Column]:
    return [F.col("`" + name.replace("`", "``") + "`") for name in df.columns]
