"""Streaming feature extraction and genre group prediction for incoming lyrics files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lyricmill.models.classifier import Classifiers
from lyricmill.operators import corpus, lyrics
from lyricmill.operators.partitioning import repartition_if_small
from lyricmill.plans.classifiers import bernoulli_nb_fit
from lyricmill.plans.lyrics import read_lemmas, read_word_tables
from lyricmill.session import run_concurrently
from lyricmill.sources.outputs import Output
from lyricmill.sources.stored_tables import AppendTable
from lyricmill.sources.tables import (
    FEATURE_COLUMNS,
    feature_schema,
    read_table,
    stream_table,
)
from lyricmill.streaming.runs import run_available_now

__all__ = ["stream_song_features", "stream_genre_predictions"]

_KEY = ["doc_id"]


def stream_song_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the features of each lyrics file as it arrives and append them to `feature_log`.

    Every song with enough text is kept: there is no cap per genre and no training flag.
    """
    output = Output.at(spark, output_dir)
    columns = [name for name in FEATURE_COLUMNS if name != "is_training"]
    table = AppendTable(
        output / "feature_log", f"doc_id bigint, {feature_schema(*columns)}"
    )
    word_tables = read_word_tables(spark, input_dir)
    groups = read_table(spark, input_dir, "genre_groups")

    def append_features(batch_df: DataFrame, batch_id: int) -> None:
        songs = repartition_if_small(batch_df, "doc_id")
        features = lyrics.with_features(songs, _KEY, *word_tables).filter("long_enough")
        table.append(corpus.with_group(features, groups), batch_id)

    run_available_now(
        _stream_songs(spark, input_dir).writeStream.foreachBatch(append_features),
        output,
        "features",
    )
    return table.read()


def stream_genre_predictions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify lyrics files as they arrive and append the results to `genre_predictions`.

    Loads `bernoulli_model` from the output folder, training it first if it does not exist. A
    resumed stream reuses the same model.
    """
    output = Output.at(spark, output_dir)
    schema = "doc_id bigint, genre string, predicted int, score double"
    table = AppendTable(output / "genre_predictions", schema)

    def load_or_train_model() -> Classifiers:
        if not (output / "bernoulli_model").exists():
            bernoulli_nb_fit(spark, input_dir, output.path)
        return Classifiers.load(output / "bernoulli_model")

    model, lemmas = run_concurrently(
        spark, load_or_train_model, lambda: read_lemmas(spark, input_dir)
    )

    def append_predictions(batch_df: DataFrame, batch_id: int) -> None:
        songs = repartition_if_small(batch_df, "doc_id")
        texts = lyrics.clean_and_filter_lyrics(
            songs.select("doc_id", "genre", "lyrics"), _KEY, lemmas
        )
        table.append(
            model.predict(texts).select("doc_id", "genre", "bernoulli.*"), batch_id
        )

    writer = _stream_songs(spark, input_dir).writeStream.foreachBatch(
        append_predictions
    )
    run_available_now(writer, output, "genre_predictions")
    return table.read()


def _stream_songs(spark: SparkSession, input_dir: str) -> DataFrame:
    return corpus.filter_song_files(stream_table(spark, input_dir, "lyric_files"))
