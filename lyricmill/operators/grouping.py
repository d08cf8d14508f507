"""Per-key top-N selection, deduplication and ordered concatenation for potentially skewed data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lyricmill.session import get_shuffle_partitions

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_n_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column],
    limit: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first `limit` rows per key, with their 1-based row number in `rank_col`.

    A hot key is never shuffled to a single task in full. Spark limits each input partition to
    `limit` rows per key before the shuffle (a partial WindowGroupLimit in the plan). If the limit
    is too large for that optimization, a salted top-N pass reduces each key first.
    """

    def rank_and_limit(candidates: DataFrame, *salt_cols: Column) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*key, *salt_cols).orderBy(*order)
        )
        return candidates.withColumn(rank_col, row_number).filter(
            F.col(rank_col) <= limit
        )

    spark = df.sparkSession
    if limit > int(spark.conf.get(_GROUP_LIMIT_SETTING)):
        salt = F.pmod(F.xxhash64(*df.columns), F.lit(get_shuffle_partitions(spark)))
        df = rank_and_limit(df, salt).drop(rank_col)
    return rank_and_limit(df)


def latest_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row that sorts last in ascending `order`."""
    return top_n_per_key(df, key, [F.desc(name) for name in order], 1, "_place").drop(
        "_place"
    )


def concat_ordered_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    column: str,
    separator: str,
    *extra_aggs: Column,
) -> DataFrame:
    """Concatenate the values of `column` per key, sorted by `order`, and compute any `extra_aggs`.

    Each group is held in memory, so the key must bound its size. For larger groups, concatenate
    bounded chunks first and then concatenate the results.
    """
    items = F.sort_array(F.collect_list(F.struct(*order, F.col(column).alias("_item"))))
    return df.groupBy(*key).agg(
        *extra_aggs, F.array_join(items["_item"], separator).alias(column)
    )
