"""Reports on the logged hold-out predictions of past training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lyricmill.operators import evaluation
from lyricmill.sources.tables import read_table

__all__ = ["hard_vote", "confusion_matrix", "classification_report", "ensemble_gain"]

_RUN_AND_MODEL = ["run_id", "model"]


def hard_vote(spark: SparkSession, input_dir: str) -> DataFrame:
    """Combine each song's predictions by majority vote, breaking ties by lowest class label."""
    votes = evaluation.compute_majority_votes(
        read_table(spark, input_dir, "prediction_log")
    )
    return votes.select("run_id", "example_id", "vote", "votes_for", "votes_cast")


def confusion_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count songs by true and predicted class for every run and model, including zero counts."""
    return evaluation.build_confusion_matrix(
        _count_logged_outcomes(spark, input_dir), _RUN_AND_MODEL
    )


def classification_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report precision, recall, F1 and support per class and overall, for every run and model."""
    groups = read_table(spark, input_dir, "genre_groups")
    return evaluation.build_classification_report(
        _count_logged_outcomes(spark, input_dir), _RUN_AND_MODEL, groups
    )


def ensemble_gain(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare the majority vote with each individual model per run, by accuracy and song counts."""
    votes = evaluation.compute_majority_votes(
        read_table(spark, input_dir, "prediction_log")
    )
    return evaluation.compare_with_ensemble(votes)


def _count_logged_outcomes(spark: SparkSession, input_dir: str) -> DataFrame:
    prediction_log = read_table(spark, input_dir, "prediction_log")
    return evaluation.count_outcomes(
        prediction_log.drop("scored_at").distinct(), _RUN_AND_MODEL
    )
