"""Parquet tables with incremental writes, whose cost depends on the size of the change.

Each change is committed atomically as one version of a `Output`.
Streaming jobs pass their batch id to make writes idempotent: a replayed batch is skipped.

Compaction is size-tiered: deltas are merged only with others of similar size. So `n` changes leave
about `log n` layers to read, and each row is rewritten about `log n` times.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lyricmill.locations import Location
from lyricmill.operators.grouping import latest_per_key
from lyricmill.operators.joins import broadcast_if_small, apply_bloom_filter
from lyricmill.sources.genre_folders import read_genre_table, write_genre_table
from lyricmill.sources.outputs import Output, Version

# Version types: a full snapshot, a compaction of all deltas after the version whose number is
# appended to the type, or a single delta.
_FULL = "full"
_FOLDED = "folded"
_CHANGE = "change"

# The newest layers are compacted into one once this many of them are of similar size.
LAYERS_PER_FOLD = 4
# A layer is of similar size unless it exceeds this multiple of the total bytes of all newer layers.
_SIZE_RATIO = 1.25

_TOMBSTONE_COLUMN = "_deleted"


class StoredTable(ABC):
    """Base class for tables with a declared schema, backed by a versioned output."""

    def __init__(self, output: Output, schema: str):
        self.output = output
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names

    @abstractmethod
    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.output.exists()

    def has_batch(self, batch_id: int | None) -> bool:
        """Return whether this is the last committed batch, the only one a stream can replay."""
        return batch_id is not None and self._last_batch() == batch_id

    def compact(self) -> None:
        """Rewrite the table as a full snapshot that supersedes all older versions."""
        self._store(self.read(), _FULL, self._last_batch())

    def _layers(self) -> tuple[list[Version], list[Version]]:
        """Return the latest full snapshot, if any, and the deltas after it, oldest first."""
        deltas: list[Version] = []
        max_version = math.inf
        for version in self.output.finished():
            version_type = version.tag.partition("-")[0]
            if version_type == _FULL:
                return [version], deltas
            if version.number <= max_version:
                deltas.insert(0, version)
                if version_type.startswith(_FOLDED):
                    max_version = int(version_type.removeprefix(_FOLDED) or 0)
        return [], deltas

    def _fold_similar(self, fold: Callable[[Sequence[Version]], DataFrame]) -> None:
        """Compact the newest layers using `fold`, if enough of them are of similar size."""
        remaining = self._layers()[1]
        tier = []
        tier_bytes = 0
        while remaining:
            layer_bytes = Location(self.output.spark, remaining[-1].path).size()
            if tier and layer_bytes > _SIZE_RATIO * tier_bytes:
                break
            tier.insert(0, remaining.pop())
            tier_bytes += layer_bytes
        if len(tier) >= LAYERS_PER_FOLD:
            after_version = remaining[-1].number if remaining else 0
            self._store(fold(tier), f"{_FOLDED}{after_version}", self._last_batch())

    def _scan(self, versions: Sequence[Version]) -> DataFrame:
        spark = self.output.spark
        if not versions:
            return spark.createDataFrame([], self.schema).limit(0)
        return spark.read.schema(self.schema).parquet(
            *[version.path for version in versions]
        )

    def _write(self, rows: DataFrame, path: str) -> None:
        rows.select(self.columns).write.parquet(path)

    def _store(self, rows: DataFrame, version_type: str, batch_id: int | None) -> str:
        tag = version_type if batch_id is None else f"{version_type}-{batch_id}"
        return self.output.publish(lambda path: self._write(rows, path), tag)

    def _last_batch(self) -> int | None:
        latest_version = next(self.output.finished(), None)
        batch_id = latest_version.tag.partition("-")[2] if latest_version else ""
        return int(batch_id) if batch_id else None


class AppendTable(StoredTable):
    """An append-only table."""

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Append rows, unless the batch is already committed."""
        if not self.has_batch(batch_id):
            self._store(rows, _CHANGE, batch_id)

    def read(self) -> DataFrame:
        base, deltas = self._layers()
        return self._scan(base + deltas)


class CountTable(StoredTable):
    """A table whose non-key columns are additive counts, summed per key on read."""

    def __init__(self, output: Output, schema: str, key: Sequence[str]):
        super().__init__(output, schema)
        self.key = list(key)

    def add(self, counts: DataFrame, batch_id: int | None = None) -> None:
        """Increment the stored counts without reading them."""
        if self.has_batch(batch_id):
            return
        self._fold_similar(self._summed)
        self._store(counts, _CHANGE, batch_id)

    def read(self) -> DataFrame:
        base, deltas = self._layers()
        return self._summed(base + deltas)

    def _summed(self, versions: Sequence[Version]) -> DataFrame:
        sums = [
            F.sum(name).alias(name) for name in self.columns if name not in self.key
        ]
        return self._scan(versions).groupBy(self.key).agg(*sums).select(self.columns)


class KeyedTable(StoredTable):
    """A merge-on-read table that keeps the last row written for each non-null key.

    With `by_genre`, every version is partitioned by genre.
    """

    def __init__(
        self, output: Output, schema: str, key: Sequence[str], by_genre: bool = False
    ):
        super().__init__(output, schema)
        self.key = list(key)
        self.by_genre = by_genre

    def upsert(
        self,
        rows: DataFrame,
        delete_where: Column | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Insert or replace rows, one per key. Columns missing from `rows` are stored as null.

        Rows matching `delete_where` delete their key instead.
        """
        if self.has_batch(batch_id):
            return
        is_deleted = (
            F.lit(False) if delete_where is None else delete_where.eqNullSafe(True)
        )
        if not self.exists():
            self._store(rows.filter(~is_deleted), _FULL, batch_id)
            return
        self._fold_similar(lambda versions: self._newest([*map(self._layer, versions)]))
        self._store(rows.withColumn(_TOMBSTONE_COLUMN, is_deleted), _CHANGE, batch_id)

    def insert_missing(self, rows: DataFrame) -> None:
        """Insert rows with new keys, leaving existing rows unchanged."""
        self.upsert(
            rows.join(self.read(), self.key, "left_anti") if self.exists() else rows
        )

    def read(self) -> DataFrame:
        return self._merged(self._all_layers())

    def read_matching(self, values: DataFrame) -> DataFrame:
        """Return all current rows matching `values` on its columns, plus a few false positives.

        Each layer is Bloom-filtered during the scan, so few non-matching rows are shuffled.
        """
        layers = self._all_layers()
        if layers and values.columns != self.key:
            union_df = reduce(DataFrame.unionByName, layers)
            values = apply_bloom_filter(union_df, values).select(self.key)
        return self._merged([apply_bloom_filter(layer, values) for layer in layers])

    def changed_rows(
        self, rows: DataFrame, compare_columns: Sequence[str]
    ) -> DataFrame:
        """Return rows that are new or differ in `compare_columns`.

        The comparison shuffles hashes rather than the column values.
        """
        if not self.exists():
            return rows
        row_hash = F.xxhash64(*compare_columns, *map(F.isnull, compare_columns)).alias(
            "_values"
        )
        source_df, target_df = (
            df.select(*self.key, row_hash) for df in (rows, self.read())
        )
        changed_keys = source_df.join(target_df, source_df.columns, "left_anti").select(
            self.key
        )
        return rows.join(broadcast_if_small(changed_keys), self.key, "left_semi")

    def newer_rows(self, rows: DataFrame, order: Sequence[str]) -> DataFrame:
        """Return rows that have a new key or sort after the stored row by `order`.

        The `stored` struct column holds the row that each would replace.
        """
        current_df = self.read_matching(rows.select(self.key))
        current_df = current_df.select(*self.key, F.struct("*").alias("stored"))
        stored_order = F.struct(*[f"stored.{name}" for name in order])
        return rows.join(current_df, self.key, "left").filter(
            F.struct(*order) > stored_order
        )

    def last_change(self) -> DataFrame:
        """Read back the rows that the last upsert inserted or replaced."""
        rows = self._layer(next(self.output.finished()))
        return rows.filter(~F.col(_TOMBSTONE_COLUMN).eqNullSafe(True)).select(
            self.columns
        )

    def _layer(self, version: Version) -> DataFrame:
        spark = self.output.spark
        schema = StructType.fromDDL(f"{self.schema}, {_TOMBSTONE_COLUMN} boolean")
        if self.by_genre:
            return read_genre_table(spark, version.path, schema)
        return spark.read.schema(schema).parquet(version.path)

    def _all_layers(self) -> list[DataFrame]:
        base, deltas = self._layers()
        return [*map(self._layer, base + deltas)]

    def _merged(self, layers: Sequence[DataFrame]) -> DataFrame:
        if not layers:
            return self._scan([])
        snapshot_df, *deltas = layers
        if deltas:
            changes_df = self._newest(deltas)
            unchanged_df = snapshot_df.join(changes_df, self.key, "left_anti")
            snapshot_df = unchanged_df.unionByName(
                changes_df.filter(~F.col(_TOMBSTONE_COLUMN))
            )
        return snapshot_df.select(self.columns)

    def _newest(self, layers: Sequence[DataFrame]) -> DataFrame:
        if len(layers) == 1:
            return layers[0]
        versioned_dfs = [
            layer.withColumn("_version", F.lit(n)) for n, layer in enumerate(layers)
        ]
        union_df = reduce(DataFrame.unionByName, versioned_dfs)
        return latest_per_key(union_df, self.key, ["_version"]).drop("_version")

    def _write(self, rows: DataFrame, path: str) -> None:
        input_columns = set(rows.columns)
        rows = rows.select(
            [
                name
                for name in (*self.columns, _TOMBSTONE_COLUMN)
                if name in input_columns
            ]
        )
        if self.by_genre:
            write_genre_table(rows, path)
        else:
            rows.write.parquet(path)


# A stored song with its source: a lyrics file, a catalog entry or an artist lookup result.
CORPUS_SCHEMA = (
    "genre string, song string, lyrics string, artist string, doc_id bigint, song_id bigint,"
    " fetched_at timestamp, lookup_id bigint, song_rank int, finished_at timestamp"
)
CORPUS_KEY = ["genre", "song"]


def get_corpus_table(output: Output) -> KeyedTable:
    """Return the lyrics corpus table in a job's output, keyed by genre and file name."""
    return KeyedTable(output / "corpus", CORPUS_SCHEMA, CORPUS_KEY, by_genre=True)
