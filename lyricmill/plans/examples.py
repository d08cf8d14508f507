"""Prepare training examples from the feature table: clean, balance, shuffle and split."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lyricmill.functions.randomness import DEFAULT_SEED
from lyricmill.operators import preparation, sampling
from lyricmill.operators.corpus import filter_song_files
from lyricmill.operators.ranking import with_position, zip_by_position
from lyricmill.sources.feature_csv import write_csv
from lyricmill.sources.outputs import Output
from lyricmill.sources.tables import read_table

__all__ = [
    "clean_feature_table",
    "training_funnel",
    "balance_genres",
    "shuffle_songs",
    "exact_train_split",
    "random_train_split",
    "attach_flags_by_position",
    "stratified_folds",
    "balanced_class_weights",
]


def clean_feature_table(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    excluded_genres: Sequence[str] = preparation.UNMODELLED_GENRES,
) -> DataFrame:
    """Clean the feature table for modelling and publish the result as `cleaned_csv`.

    Drops excluded genres and songs with non-ASCII text, strips digits and truncates all texts
    to the length of the shortest.
    """
    features = read_table(spark, input_dir, "song_features")
    cleaned = preparation.clean_for_models(features, excluded_genres)
    publish_cleaned(cleaned, Output.at(spark, output_dir))
    return cleaned


def publish_cleaned(cleaned: DataFrame, output: Output) -> None:
    """Publish the output of `clean_for_models` as `cleaned_csv`."""
    (output / "cleaned_csv").publish(
        partial(write_csv, cleaned[preparation.CLEANED_COLUMNS])
    )


def training_funnel(
    spark: SparkSession,
    input_dir: str,
    excluded_genres: Sequence[str] = preparation.UNMODELLED_GENRES,
) -> DataFrame:
    """Report per-genre song and character counts through the cleaning and balancing steps."""
    features = read_table(spark, input_dir, "song_features")
    return preparation.count_preparation_steps(features, excluded_genres)


def balance_genres(spark: SparkSession, input_dir: str) -> DataFrame:
    """Downsample each genre to its first N rows, N being the lowest non-null `song` count per genre."""
    features = read_table(spark, input_dir, "song_features").filter(
        F.col("genre").isNotNull()
    )
    songs = features.select("row_id", "genre", "song", "group_no")
    min_class_size = (
        sampling.count_per_class(songs, "genre", "song").agg(F.min("examples")).scalar()
    )
    balanced = with_position(songs, ["row_id"], ["genre"]).filter(
        F.col("position") < min_class_size
    )
    return balanced.select(*songs.columns, (F.col("position") + 1).alias("genre_rank"))


def shuffle_songs(
    spark: SparkSession, input_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each row of the feature table a position in a reproducible random order."""
    songs = read_table(spark, input_dir, "song_features").select("row_id", "genre")
    return sampling.shuffle_rows(songs, ["row_id"], seed)


def exact_train_split(
    spark: SparkSession,
    input_dir: str,
    share: float = sampling.TRAINING_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Randomly flag an exact fraction of the stored songs for training."""
    songs = filter_song_files(read_table(spark, input_dir, "lyric_files")).select(
        "doc_id", "genre"
    )
    return sampling.exact_split(songs, ["doc_id"], share, seed)


def random_train_split(
    spark: SparkSession,
    input_dir: str,
    share: float = sampling.TRAINING_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each labelled example to "train" with probability `share`, otherwise to "test"."""
    features = read_table(spark, input_dir, "song_features")
    examples = features.select("row_id", "group_no", "cleaned_lyrics").dropna()
    is_training = sampling.is_in_training_split(["row_id"], share, seed)
    return examples.withColumn("split", F.when(is_training, "train").otherwise("test"))


def attach_flags_by_position(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join separately stored training flags to the stored songs by row position."""
    songs = filter_song_files(read_table(spark, input_dir, "lyric_files"))
    flags = (
        read_table(spark, input_dir, "song_features")
        .select("row_id", "is_training")
        .dropna()
    )
    return zip_by_position(
        songs.select("doc_id", "genre", "song"), flags, ["doc_id"], ["row_id"]
    )


def stratified_folds(
    spark: SparkSession, input_dir: str, folds: int = sampling.NUM_FOLDS
) -> DataFrame:
    """Assign the training rows to cross-validation folds that preserve the class distribution."""
    examples = preparation.select_training_rows(
        read_table(spark, input_dir, "song_features")
    )
    return sampling.with_stratified_folds(
        examples.select("row_id", "group_no"), "group_no", ["row_id"], folds
    )


def balanced_class_weights(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute class weights that compensate for class imbalance in the training rows."""
    examples = preparation.select_training_rows(
        read_table(spark, input_dir, "song_features")
    )
    return sampling.compute_class_weights(examples, "group_no")
