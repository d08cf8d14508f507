"""Human-readable tables for inspecting fitted classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from lyricmill.functions.arrays import array_literal
from lyricmill.functions.choices import mask_score_at
from lyricmill.models.classifier import Classifiers
from lyricmill.operators.grouping import top_n_per_key

# Sentinels for rows that are not terms. Terms never contain angle brackets, so they cannot collide.
OTHER_TERMS, BIAS = "<other>", "<bias>"

TOP_TERMS = 25
_ADVANTAGE_DECIMALS = 9


def list_weights(models: Classifiers, name: str, with_bias: bool = True) -> DataFrame:
    """Return one classifier's weights as rows of (label, term, weight).

    The weight that a naive Bayes class assigns to unseen terms is listed once, as "<other>".

    Args:
        with_bias: include each class's bias as "<bias>".
    """
    scorer = models.scorers[name]
    weights_df = _explode_class_weights(models, name).select("place", "term", "weight")
    sentinel_weights = {OTHER_TERMS: scorer.unseen, BIAS: with_bias and scorer.bias}
    sentinel_rows = [
        {"place": class_index, "term": term, "weight": weight}
        for term, weights in sentinel_weights.items()
        for class_index, weight in enumerate(weights or [])
    ]
    sentinel_df = weights_df.sparkSession.range(1, numPartitions=1).select(
        F.inline(
            array_literal(
                sentinel_rows, "array<struct<place: int, term: string, weight: double>>"
            )
        )
    )
    label = models.label(F.col("place")).alias("label")
    return weights_df.unionByName(sentinel_df).select(label, "term", "weight")


def top_terms_by_class(
    models: Classifiers, name: str, limit: int = TOP_TERMS
) -> DataFrame:
    """Rank each class's terms by how far their weight exceeds that of the best other class.

    Returns (label, term_rank, term, advantage). The result is empty if there is only one class.
    """
    max_other_weight = F.array_max(
        mask_score_at(models.all_weights(name), F.col("place"))
    )
    advantages_df = _explode_class_weights(models, name).select(
        models.label(F.col("place")).alias("label"),
        "term",
        (F.col("weight") - max_other_weight).alias("advantage"),
    )
    order = [F.round("advantage", _ADVANTAGE_DECIMALS).desc(), F.asc("term")]
    candidates_df = advantages_df.filter(F.lit(len(models.classes) > 1))
    top_terms_df = top_n_per_key(candidates_df, ["label"], order, limit, "term_rank")
    return top_terms_df.select("label", "term_rank", "term", "advantage")


def _explode_class_weights(models: Classifiers, name: str) -> DataFrame:
    is_sparse = isinstance(models.weights.rows.schema[name].dataType, MapType)
    entries = (F.explode_outer if is_sparse else F.posexplode_outer)(name).alias(
        "place", "stored"
    )
    exploded_df = models.weights.rows.select("*", entries).filter(
        F.col("stored").isNotNull()
    )
    return exploded_df.withColumn(
        "weight", F.col("stored") + models.unseen(name)[F.col("place")]
    )
