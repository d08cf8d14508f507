"""Balancing, shuffling and splitting. Results depend on keys and seeds, never on partitioning."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lyricmill.functions.randomness import DEFAULT_SEED, random_bits, random_fraction
from lyricmill.operators.joins import broadcast_if_small
from lyricmill.operators.ranking import with_position

TRAINING_FRACTION = 0.8
NUM_FOLDS = 5


def count_per_class(rows: DataFrame, label: str, count_col: str = "*") -> DataFrame:
    """Count the rows, or the non-null values of `count_col`, in each class as `examples`."""
    return rows.groupBy(label).agg(F.count(count_col).alias("examples"))


def get_min_class_size(rows: DataFrame, label: str, count_col: str = "*") -> int:
    """Return the smallest count from `count_per_class`, or 0 for empty input."""
    return (
        count_per_class(rows, label, count_col).agg(F.min("examples")).first()[0] or 0
    )


def compute_class_weights(rows: DataFrame, label: str) -> DataFrame:
    """Return `count_per_class` with a `weight` that equalizes each class's loss contribution."""
    counts = count_per_class(rows, label)
    mean_size = counts.agg(F.avg("examples")).scalar()
    return counts.withColumn("weight", mean_size / F.col("examples"))


def limit_per_class(rows: DataFrame, label: str, order: str, limit: int) -> DataFrame:
    """Keep the first `limit` rows of each non-null class, sorted by `order`.

    `order` must be unique within a class. Only the `label` and `order` columns are ranked, to find
    each class's cutoff. The full rows are then filtered in their existing partitions.
    """
    ranked = with_position(rows.select(label, order), [order], [label])
    within_limit = ranked.filter(F.col("position") < limit)
    cutoffs = broadcast_if_small(
        within_limit.groupBy(label).agg(F.max(order).alias("_last"))
    )
    return (
        rows.join(cutoffs, label)
        .filter(F.col(order) <= F.col("_last"))
        .select(rows.columns)
    )


def balance_classes(
    rows: DataFrame, label: str, order: str, count_col: str = "*"
) -> DataFrame:
    """Undersample each non-null class to the minority class size, keeping its first rows."""
    labelled = rows.filter(F.col(label).isNotNull())
    return limit_per_class(
        labelled, label, order, get_min_class_size(labelled, label, count_col)
    )


def shuffle_rows(
    rows: DataFrame, key: Sequence[str], seed: int = DEFAULT_SEED, name: str = "new_pos"
) -> DataFrame:
    """Add each row's 0-based position in a seeded random permutation."""
    randomized = rows.withColumn("_draw", random_bits(key, "shuffle", seed))
    return with_position(randomized, ["_draw", *key], name=name).drop("_draw")


def exact_split(
    rows: DataFrame,
    key: Sequence[str],
    share: float = TRAINING_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add `is_training`: 1 for exactly ceil(share * n) random rows and 0 for the rest.

    Only the sort keys are ranked, to find the training set cutoff. The full rows are then flagged
    by comparing against that cutoff.
    """
    row_count = rows.count()
    train_size = math.ceil(Fraction(str(share)) * row_count)
    randomized = rows.withColumn("_draw", random_bits(key, "exact-split", seed))
    order = ["_draw", *key]
    ranked = with_position(randomized.select(order), order, row_count=row_count)
    cutoff = ranked.filter(F.col("position") == train_size - 1).agg(
        F.max(F.struct(*order))
    )
    is_training = F.when(F.struct(*order) <= cutoff.scalar(), 1).otherwise(0)
    return randomized.withColumn("is_training", is_training).drop("_draw")


def is_in_training_split(
    key: Sequence[str], share: float = TRAINING_FRACTION, seed: int = DEFAULT_SEED
) -> Column:
    """Return true with probability `share`. Stable when other rows are added or removed."""
    return random_fraction(key, "random-split", seed) < share


def with_stratified_folds(
    rows: DataFrame, label: str, order: Sequence[str], num_folds: int = NUM_FOLDS
) -> DataFrame:
    """Assign a `fold` round-robin within each class to preserve the class distribution."""
    ranked = with_position(rows, order, [label], name="fold")
    return ranked.withColumn("fold", (F.col("fold") % num_folds).cast("int"))
