"""Classification metrics for rows with an `actual` and a `predicted` class, grouped by `by`.

Predictions are first counted per class pair. All reports are derived from that small aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lyricmill.functions.choices import count_votes, majority

_METRICS = ("precision", "recall", "f1")


def unpivot_predictions(
    predictions: DataFrame, label_col: str, model_cols: Sequence[str]
) -> DataFrame:
    """Unpivot the per-model prediction columns into `model` and `predicted` columns."""
    labelled = predictions.withColumnRenamed(label_col, "actual")
    id_cols = [name for name in labelled.columns if name not in model_cols]
    return labelled.unpivot(id_cols, list(model_cols), "model", "predicted")


def count_outcomes(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count `songs` per observed (actual, predicted) pair, excluding rows where either is null."""
    valid_predictions = predictions.filter(
        F.col("actual").isNotNull() & F.col("predicted").isNotNull()
    )
    return valid_predictions.groupBy(*by, "actual", "predicted").agg(
        F.count("*").alias("songs")
    )


def build_confusion_matrix(outcomes: DataFrame, by: Sequence[str]) -> DataFrame:
    """Zero-fill `count_outcomes` output into a square confusion matrix of the observed classes."""
    classes = F.array_union(F.collect_set("actual"), F.collect_set("predicted"))
    observed_cells = F.collect_list(F.struct("actual", "predicted", "songs"))
    matrices = outcomes.groupBy(*by).agg(
        classes.alias("classes"), observed_cells.alias("counted")
    )

    def build_zero_row(label: Column) -> Column:
        actual = label.alias("actual")
        zero = F.lit(0).cast("bigint").alias("songs")
        return F.transform(
            "classes", lambda pred: F.struct(actual, pred.alias("predicted"), zero)
        )

    cells = F.inline(
        F.concat("counted", F.flatten(F.transform("classes", build_zero_row)))
    )
    by_cell = matrices.select(*by, cells).groupBy(*by, "actual", "predicted")
    return by_cell.agg(F.sum("songs").alias("songs"))


def get_class_names(groups: DataFrame) -> DataFrame:
    """Return each `group_no` with its minimum `report_name`, or null if it has none."""
    return (
        groups.coalesce(1)
        .groupBy("group_no")
        .agg(F.min("report_name").alias("report_name"))
    )


def with_class_names(cells: DataFrame, groups: DataFrame) -> DataFrame:
    """Add `actual_name` and `predicted_name` to the cells of a confusion matrix."""
    named_cells = cells
    for label_col in ("actual", "predicted"):
        named_cells = named_cells.join(
            get_class_names(groups).toDF(label_col, f"{label_col}_name"),
            label_col,
            "left",
        )
    return named_cells.select(*cells.columns, "actual_name", "predicted_name")


def compute_class_metrics(outcomes: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute support, true positives (`hits`), precision, recall and F1 for each `label`.

    Takes the output of `count_outcomes`. A metric with a zero denominator is 0.
    """
    label = F.col("label")
    actual = F.col("actual")
    predicted = F.col("predicted")

    def count_songs_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("songs")).otherwise(0))

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))

    support = count_songs_where(actual == label)
    predicted_positives = count_songs_where(predicted == label)
    true_positives = count_songs_where(actual == predicted)
    outcome_labels = F.explode(F.array_distinct(F.array(actual, predicted)))
    return (
        outcomes.withColumn("label", outcome_labels)
        .groupBy(*by, "label")
        .agg(
            safe_divide(true_positives, predicted_positives).alias("precision"),
            safe_divide(true_positives, support).alias("recall"),
            safe_divide(2 * true_positives, support + predicted_positives).alias("f1"),
            support.alias("support"),
            true_positives.alias("hits"),
        )
    )


def build_classification_report(
    outcomes: DataFrame, by: Sequence[str], groups: DataFrame
) -> DataFrame:
    """Return class metrics with names from `groups`, plus "macro", "weighted" and "accuracy" rows."""
    class_names = get_class_names(groups).toDF("label", "class_name")
    class_metrics = compute_class_metrics(outcomes, by).join(
        class_names, "label", "left"
    )

    # Every class contributes to its own entry and to the three summaries, each a weighted mean.
    # Accuracy is the recall weighted by support.
    entry, support = F.col("entry"), F.col("support")
    summaries = ["macro", "weighted", "accuracy"]
    entries = F.explode(
        F.array_prepend(F.lit(summaries), F.col("label").cast("string"))
    )
    weight = F.when(entry.isin("weighted", "accuracy"), support).otherwise(1)

    def weighted_mean(metric: str) -> Column:
        value = F.when(entry == "accuracy", F.col("recall")).otherwise(F.col(metric))
        return (F.sum(value * weight) / F.sum(weight)).alias(metric)

    class_name = F.when(~entry.isin(summaries), F.col("class_name")).alias("class_name")
    return (
        class_metrics.withColumn("entry", entries)
        .groupBy(*by, "entry", class_name)
        .agg(*map(weighted_mean, _METRICS), F.sum(support).alias("support"))
    )


def find_top_misclassifications(outcomes: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's accuracy and its most frequent incorrect prediction."""
    is_correct = F.col("actual") == F.col("predicted")
    prediction_counts = outcomes.groupBy(
        *by, F.when(~is_correct, F.col("predicted")).alias("mistake")
    ).agg(F.sum("songs").alias("songs"))
    songs = F.col("songs")
    wrong_label = F.col("mistake")
    total = F.sum(songs)
    correct = F.sum(F.when(wrong_label.isNull(), songs).otherwise(0))
    top_wrong_label = F.min(
        F.when(wrong_label.isNotNull(), F.struct(-songs, wrong_label))
    )["mistake"]
    return prediction_counts.groupBy(*by).agg(
        total.alias("tested"),
        correct.alias("correct"),
        (correct / total).alias("accuracy"),
        top_wrong_label.alias("mistaken_for"),
    )


def compute_majority_votes(prediction_log: DataFrame) -> DataFrame:
    """Compute the majority `vote` for each run and example, with `votes_for` and `votes_cast`.

    `ballots` holds the example's (model, actual, predicted) structs. They are deduplicated before
    the shuffle, so there is one element per model even if a row was logged repeatedly.
    """
    ballots = F.collect_set(F.struct("model", "actual", "predicted")).alias("ballots")
    predictions = F.col("ballots.predicted")
    votes = (
        prediction_log.groupBy("run_id", "example_id")
        .agg(ballots)
        .withColumn("vote", majority(predictions))
    )
    return votes.withColumns(
        {
            "votes_for": count_votes(predictions, F.col("vote")),
            "votes_cast": F.size(F.array_compact(predictions)),
        }
    )


def compare_with_ensemble(votes: DataFrame) -> DataFrame:
    """Compare each model in `compute_majority_votes` with the ensemble on the same songs, per run."""
    predictions = votes.select("run_id", "vote", F.inline("ballots"))
    model_correct = F.col("predicted") == F.col("actual")
    ensemble_correct = F.col("vote") == F.col("actual")
    return (
        predictions.filter(model_correct.isNotNull())
        .groupBy("run_id", "model")
        .agg(
            F.count("*").alias("songs"),
            F.avg(model_correct.cast("int")).alias("model_accuracy"),
            F.avg(ensemble_correct.cast("int")).alias("vote_accuracy"),
            F.count_if(ensemble_correct & ~model_correct).alias("rescued"),
            F.count_if(model_correct & ~ensemble_correct).alias("spoiled"),
        )
    )
