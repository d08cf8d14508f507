"""An append-only table keyed by content digest."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lyricmill.operators.joins import compute_hot_key_salts, salted_join
from lyricmill.session import get_target_partitions
from lyricmill.sources.buckets import BucketLayout
from lyricmill.sources.outputs import Output


class DigestStore:
    """A persistent, append-only table with one row per `digest`.

    Each append publishes one run, bucketed and sorted by digest. Incomplete runs are ignored, so an
    interrupted job can safely be retried. Concurrent writers are not supported.

    Args:
        value_schema: DDL schema of the columns that follow `digest`.
        buckets: Bucket count for a new store. Defaults to the session's shuffle partition count.
            An existing store keeps its bucket count until it is compacted.
    """

    def __init__(self, output: Output, value_schema: str, buckets: int | None = None):
        self._output = output
        self._schema = f"digest binary, {value_schema}"
        self._first_buckets = buckets or get_target_partitions(output.spark)

    @property
    def buckets(self) -> int:
        """The bucket count for the next run."""
        latest_version = next(self._output.finished(), None)
        return (
            int(latest_version.tag.partition("-")[2])
            if latest_version
            else self._first_buckets
        )

    def runs(self) -> list[DataFrame]:
        """Return the stored runs, oldest first. Each digest appears in only one run."""
        runs = []
        for version in self._output.finished():
            run_type, _, buckets = version.tag.partition("-")
            runs.append(
                self._layout(int(buckets)).read(self._output.spark, version.path)
            )
            if run_type == "all":
                break
        return runs[::-1]

    def read(self) -> DataFrame:
        """Return all stored rows."""
        return reduce(DataFrame.union, self.runs() or [self._nothing()])

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return rows whose digest is not yet stored, using a sort-merge anti-join per run."""
        for run_df in self.runs():
            df = df.join(run_df.select("digest").hint("merge"), "digest", "left_anti")
        return df

    def append(self, df: DataFrame) -> None:
        """Append rows whose digest is not yet stored. Digests must be unique within `df`."""
        self._publish(self.unseen(df), "added", self.buckets)

    def compact(self, buckets: int | None = None) -> None:
        """Merge all runs into one. Pass a higher `buckets` if the store has outgrown its layout."""
        self._publish(self.read(), "all", buckets or self.buckets)

    def look_up(self, df: DataFrame, spread_by: str) -> DataFrame:
        """Left-join the stored columns onto `df` by `digest`.

        Only `df` is shuffled, not the bucketed runs. Hot digests that would skew a bucket are
        salted by `spread_by` instead. `df` is evaluated multiple times.
        """
        spark = df.sparkSession
        salts_df = compute_hot_key_salts(df.select("digest"))
        hot_keys = salts_df.collect()
        if not hot_keys:
            return self._join_runs(df)
        salts_df = spark.createDataFrame(hot_keys, salts_df.schema)
        hot_digests_df = F.broadcast(salts_df.select("digest"))
        skewed_df = df.join(hot_digests_df, "digest", "left_semi")
        skewed_joined_df = salted_join(
            skewed_df, self._join_runs(salts_df.select("digest")), spread_by, salts_df
        )
        return self._join_runs(
            df.join(hot_digests_df, "digest", "left_anti")
        ).unionByName(skewed_joined_df)

    def _join_runs(self, df: DataFrame) -> DataFrame:
        runs = self.runs() or [self._nothing()]
        value_cols = runs[0].columns[1:]
        run_cols = [f"_run_{index}" for index in range(len(runs))]
        for name, run_df in zip(run_cols, runs):
            lookup_df = run_df.select("digest", F.struct(*value_cols).alias(name))
            df = df.join(lookup_df.hint("merge"), "digest", "left")
        return df.withColumns(
            {name: F.coalesce(*run_cols)[name] for name in value_cols}
        ).drop(*run_cols)

    def _publish(self, df: DataFrame, run_type: str, buckets: int) -> None:
        df = df.select(self._nothing().columns)
        layout = self._layout(buckets)
        self._output.publish(
            lambda path: layout.write(df, path), f"{run_type}-{buckets}"
        )

    def _layout(self, buckets: int) -> BucketLayout:
        return BucketLayout(self._schema, "digest", buckets)

    def _nothing(self) -> DataFrame:
        return self._output.spark.createDataFrame([], self._schema).limit(0)
