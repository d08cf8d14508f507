"""Join helpers that minimize shuffling and handle skewed keys."""

from __future__ import annotations

import math
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, NullType, StringType, StructField

from lyricmill.scratch import materialize
from lyricmill.session import get_shuffle_partitions

# Size limits for collecting or broadcasting a DataFrame.
BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES = 64 * 2**20

# A Bloom filter has at most 2**20 words of 64 bits, and a key sets three bits of one word.
_BLOOM_ADDRESS_BITS = 20
_BLOOM_NUM_HASHES = 3


def collect_if_small(rows: DataFrame) -> pa.Table | None:
    """Collect `rows` as an Arrow table, or return None if they exceed the broadcast limits."""
    materialized, is_small = materialize_join_side(rows)
    return materialized.toArrow() if is_small else None


def materialize_join_side(rows: DataFrame) -> tuple[DataFrame, bool]:
    """Materialize a join side and report whether it is small enough to broadcast."""
    observation = Observation()
    materialized = materialize(
        rows.observe(observation, _fits_broadcast(rows).alias("fits")), "side"
    )
    return materialized, observation.get["fits"]


def try_broadcast(rows: DataFrame) -> DataFrame | None:
    """Materialize a join side and return it with a broadcast hint, or None if it is too large.

    Adaptive query execution would also detect the size, but only after shuffling the other side.
    """
    materialized, is_small = materialize_join_side(rows)
    return F.broadcast(materialized) if is_small else None


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Like `try_broadcast`, but fall back to the materialized DataFrame for a shuffle join."""
    materialized, is_small = materialize_join_side(rows)
    return F.broadcast(materialized) if is_small else materialized


def apply_bloom_filter(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Prefilter `rows` with a Bloom filter of the other side's join keys, without shuffling `rows`.

    All matching rows are kept, along with a few false positives. The filter's size is bounded
    regardless of key count; beyond about ten million keys, only the false positive rate grows.

    Args:
        keys: only the join key columns, with the same names and types as in `rows`.
    """
    key_hash = F.xxhash64(*keys.columns)
    word_index = F.shiftrightunsigned(key_hash, 64 - _BLOOM_ADDRESS_BITS)
    bit_positions = [
        F.shiftright(key_hash, 6 * probe).bitwiseAND(63)
        for probe in range(_BLOOM_NUM_HASHES)
    ]
    mask = reduce(
        Column.bitwiseOR,
        (
            F.call_function("shiftleft", F.lit(1).cast("long"), pos.cast("int"))
            for pos in bit_positions
        ),
    )
    bloom_words = keys.groupBy(word_index.alias("_address")).agg(
        F.bit_or(mask).alias("_word")
    )
    might_contain = (word_index == F.col("_address")) & (
        F.col("_word").bitwiseAND(mask) == mask
    )
    return rows.join(F.broadcast(bloom_words), might_contain, "left_semi")


def compute_hot_key_salts(keys: DataFrame) -> DataFrame:
    """Compute the number of `salts` that each hot key needs, given a table's join key columns.

    A key is hot if it has more rows than an average shuffle partition, so there are fewer hot
    keys than partitions and the result can always be broadcast.
    """
    return compute_salts_from_counts(keys.groupBy(keys.columns).count(), keys.count())


def compute_salts_from_counts(counts: DataFrame, total_rows: int) -> DataFrame:
    """Like `compute_hot_key_salts`, but use a precomputed `count` per key and total row count."""
    avg_partition_rows = max(
        math.ceil(total_rows / get_shuffle_partitions(counts.sparkSession)), 1
    )
    hot_keys = counts.filter(F.col("count") > avg_partition_rows)
    return hot_keys.withColumn(
        "salts", F.ceil(F.col("count") / avg_partition_rows)
    ).drop("count")


def salted_join(
    left: DataFrame,
    right: DataFrame,
    spread_by: str,
    salts: DataFrame,
    how: str = "inner",
) -> DataFrame:
    """Join with salting to distribute the rows of each hot key across several tasks.

    Args:
        left: the skewed side. Its rows are salted by the hash of `spread_by`.
        right: the side whose hot-key rows are replicated once per salt.
        salts: the output of `compute_hot_key_salts`, whose key columns define the join key.
        how: an inner or any left join. Other types would return the replicated rows of `right`.
    """
    if how != "inner" and not how.startswith("left"):
        raise ValueError(f"a {how} join cannot be salted")
    key = [name for name in salts.columns if name != "salts"]

    def with_salt_counts(side: DataFrame) -> DataFrame:
        return side.join(F.broadcast(salts), key, "left").fillna(1, ["salts"])

    salted = with_salt_counts(left).withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), "salts")
    )
    salt_values = F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
    replicated = with_salt_counts(right).withColumn("_salt", salt_values)
    return (
        salted.drop("salts")
        .join(replicated.drop("salts"), [*key, "_salt"], how)
        .drop("_salt")
    )


def skew_aware_join(
    left: DataFrame, right: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Use a broadcast join if `right` is small, otherwise a `salted_join` of the materialized sides."""
    right, is_small = materialize_join_side(right)
    if is_small:
        return left.join(F.broadcast(right), key, how)
    left = materialize(left, "skewed-side")
    return salted_join(
        left, right, spread_by, compute_hot_key_salts(left.select(key)), how
    )


def _fits_broadcast(rows: DataFrame) -> Column:
    row_bytes = sum(
        (_estimate_value_bytes(field) for field in rows.schema), F.lit(0).cast("long")
    )
    total_bytes = F.coalesce(F.sum(row_bytes), F.lit(0))
    return (F.count("*") <= BROADCAST_ROWS) & (total_bytes <= BROADCAST_BYTES)


def _estimate_value_bytes(field: StructField) -> Column:
    value = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (StringType, BinaryType)):
        return F.coalesce(F.octet_length(value), F.lit(0)) + 8
    if isinstance(field.dataType, (AtomicType, NullType)):
        return F.lit(8)
    # Scale by 4: a nested number takes 8 bytes in a row, and at least 2 as JSON.
    return F.coalesce(F.octet_length(F.to_json(value)), F.lit(0)).cast("long") * 4 + 8
