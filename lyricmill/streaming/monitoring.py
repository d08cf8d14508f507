"""Streaming aggregations: the Bernoulli model's term counts and each model's daily accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lyricmill.models.vocabulary import DEFAULT_TERMS, distinct_terms
from lyricmill.operators.joins import broadcast_if_small
from lyricmill.operators.partitioning import repartition_if_small
from lyricmill.operators.preparation import select_training_rows
from lyricmill.session import run_concurrently
from lyricmill.sources.outputs import Output
from lyricmill.sources.stored_tables import CountTable
from lyricmill.sources.tables import stream_table
from lyricmill.streaming.runs import run_available_now, build_deduplicating_writer

__all__ = ["stream_bayes_counts", "stream_daily_accuracy"]

_SECONDS_PER_DAY = 86_400
_TERM_COUNTS_SCHEMA = "group_no int, term string, doc_count bigint"
_DAILY_COUNTS_SCHEMA = (
    "scored_on date, model string, logged bigint, judged bigint, correct bigint"
)


def stream_bayes_counts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the Bernoulli model's term counts as labelled songs arrive.

    Each batch adds its counts to `term_counts` and `group_counts`, so its cost depends on the batch
    size rather than the vocabulary size. `in_vocabulary` is computed at read time, so a term that
    temporarily exceeds the maximum document frequency loses no counts.
    """
    output = Output.at(spark, output_dir)
    term_table = CountTable(
        output / "term_counts", _TERM_COUNTS_SCHEMA, ["group_no", "term"]
    )
    group_table = CountTable(
        output / "group_counts", "group_no int, group_rows bigint", ["group_no"]
    )
    terms = distinct_terms(DEFAULT_TERMS.max_words)

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        repartitioned_df = repartition_if_small(batch_df, "row_id")
        postings = repartitioned_df.select("group_no", F.explode(terms).alias("term"))
        term_counts = postings.groupBy(term_table.key).agg(
            F.count("*").alias("doc_count")
        )
        group_counts = batch_df.groupBy(group_table.key).agg(
            F.count("*").alias("group_rows")
        )
        run_concurrently(
            spark,
            lambda: term_table.add(term_counts, batch_id),
            lambda: group_table.add(group_counts, batch_id),
        )

    training_stream = select_training_rows(
        stream_table(spark, input_dir, "song_features")
    )
    run_available_now(
        training_stream.writeStream.foreachBatch(update_counts), output, "bayes_counts"
    )

    groups = broadcast_if_small(group_table.read())
    max_docs = DEFAULT_TERMS.max_docs(
        group_table.read().agg(F.sum("group_rows")).first()[0] or 0
    )
    doc_frequency = F.sum("doc_count").over(Window.partitionBy("term"))
    flagged_df = term_table.read().withColumn(
        "in_vocabulary", doc_frequency <= max_docs
    )
    return flagged_df.join(groups, "group_no").select(
        *term_table.columns, "group_rows", "in_vocabulary"
    )


def stream_daily_accuracy(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each model's accuracy per UTC day, handling late and duplicate logged predictions.

    The streaming state holds all predictions seen so far. Each batch adds the counts for its new
    predictions to the table `daily_counts`.
    """
    output = Output.at(spark, output_dir)
    table = CountTable(
        output / "daily_counts", _DAILY_COUNTS_SCHEMA, ["scored_on", "model"]
    )
    # Derive the date from epoch seconds so it is independent of the session time zone.
    utc_date = F.date_from_unix_date(
        F.floor(F.unix_seconds("scored_at") / _SECONDS_PER_DAY).cast("int")
    )
    is_correct = F.col("actual") == F.col("predicted")

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        counts = batch_df.groupBy(utc_date.alias("scored_on"), "model").agg(
            F.count("*").alias("logged"),
            F.count(is_correct).alias("judged"),
            F.count_if(is_correct).alias("correct"),
        )
        table.add(counts, batch_id)

    prediction_stream = stream_table(spark, input_dir, "prediction_log")
    run_available_now(
        build_deduplicating_writer(prediction_stream, table, update_counts),
        output,
        "daily_counts",
    )
    return table.read().withColumn("accuracy", F.try_divide("correct", "judged"))
