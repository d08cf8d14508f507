"""Exact substring deduplication using a log-structured index of suffix arrays.

Each batch of documents gets a sparse suffix array (see `suffix_arrays`), bucketed and sorted by
suffix head. The array is merge-joined with the older levels to find matching heads, then compacted
with levels of similar size (Bentley and Saxe 1980). After `n` batches there are about `log n`
levels, and each suffix has been rewritten about `log n` times.

    <index>/v000003/batch         the third batch's suffix array
    <index>/v000003/merged        that array merged with older levels, if compaction ran
    <index>/v000003/matches       segments from this or earlier batches that share a head
    <index>/v000003/state.json    the settings, indexed batches and active levels
"""

from __future__ import annotations

import json
import math
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lyricmill.llm import suffix_arrays
from lyricmill.llm.documents import select_document_texts
from lyricmill.llm.suffix_arrays import (
    GRAM_BYTES,
    SORTED_RUN_SCHEMA,
    SPAN_SCHEMA,
    SUFFIX_SCHEMA,
    WINDOW_SCHEMA,
)
from lyricmill.locations import Location
from lyricmill.operators.joins import (
    broadcast_if_small,
    apply_bloom_filter,
    salted_join,
    compute_salts_from_counts,
)
from lyricmill.scratch import ScratchSpace, materialize
from lyricmill.session import get_target_partitions
from lyricmill.sources.buckets import BucketLayout
from lyricmill.sources.outputs import Output

_MATCH_SCHEMA = "head bigint, digest bigint, doc_id bigint, start bigint, length int"

# An older level is compacted with the newer ones if it is at most this many times their total size.
_LEVEL_RATIO = 1.5


class SuffixIndex:
    """An incremental document index for finding repeated substrings of `min_length` bytes.

    Texts are compared as UTF-8 bytes, and matches never cross document boundaries. Null texts and
    texts shorter than `min_length` never match. Rows with a null `doc_id` are ignored, rows in a
    batch with the same `doc_id` are treated as one document, and other columns are not read.
    Concurrent writers are not supported.

    Args:
        depth: prefix length in bytes used to sort and match suffixes. Does not affect the result.
        buckets: bucket count for a new index. Defaults to the session's shuffle partition count.
    """

    def __init__(
        self,
        output: Output,
        min_length: int = 400,
        depth: int = 48,
        buckets: int | None = None,
    ):
        if not GRAM_BYTES <= depth < min_length:
            raise ValueError(
                f"depth must be at least {GRAM_BYTES} and below min_length"
            )
        self._output, self._spark = output, output.spark
        self._settings = {"min_length": min_length, "depth": depth}
        buckets = buckets or get_target_partitions(self._spark)
        self._state = {
            "settings": self._settings,
            "buckets": buckets,
            "batches": [],
            "levels": {},
        }
        if output.exists():
            self._state = json.loads(self._state_file(output.current()).read_text())
        if self._state["settings"] != self._settings:
            raise ValueError(f"{output.path} was built with {self._state['settings']}")
        self._layout = BucketLayout(SUFFIX_SCHEMA, "head", self._state["buckets"])

    @property
    def level_sizes(self) -> list[int]:
        """The number of suffixes added to each level, oldest level first."""
        return list(self._state["levels"].values())

    def add(self, documents: DataFrame, name: str) -> None:
        """Index a batch of new documents. A known `name` is skipped, so reruns are idempotent."""
        if name in self._state["batches"]:
            return
        build_runs = partial(suffix_arrays.sorted_runs, **self._settings)
        with ScratchSpace(self._spark, "suffixes") as scratch:
            runs = scratch.materialize(
                select_document_texts(documents).mapInArrow(
                    build_runs, SORTED_RUN_SCHEMA
                )
            )
            path = self._output.publish(partial(self._write_version, runs, name))
        self._state = json.loads(self._state_file(path).read_text())

    def repeated_spans(self, documents: DataFrame, crowd: int = 4096) -> DataFrame:
        """Return the maximal byte ranges (`doc_id`, `start`, `end`) covered by repeated substrings.

        All occurrences count, including overlapping ones and those within a single document. A
        matched segment with an exact duplicate is reported in full. For the remaining segments,
        the content is fetched and compared window by window.

        Args:
            documents: all indexed documents. Required because the index does not store text.
            crowd: target number of segments per part when splitting a skewed head for comparison.
                Does not affect the result.
        """
        paths = [f"{version.path}/matches" for version in self._output.finished()]
        matches = self._spark.read.schema(_MATCH_SCHEMA).parquet(*paths)
        segment = F.struct("doc_id", "start", "length")
        with ScratchSpace(self._spark, "segments") as scratch:
            variants = matches.groupBy("head", "digest").agg(
                F.min(segment).alias("segment"),
                (F.min(segment) != F.max(segment)).alias("repeats"),
                F.count("*").alias("count"),
            )
            variants = scratch.materialize(variants)
            duplicate_spans = _duplicate_segments(matches, variants)
            unresolved = scratch.materialize(
                _unresolved_segments(variants, crowd, scratch)
            )
            candidates = scratch.materialize(_with_content(unresolved, documents))
            return materialize(
                _merged(duplicate_spans.union(self._checked(candidates, crowd))),
                "spans",
            )

    def _write_version(self, runs: DataFrame, name: str, path: str) -> None:
        # Keep one suffix per head from each run, so that frequent heads cannot skew a bucket.
        deduplicated = runs.filter("leads").drop("leads", "shares_head")
        self._layout.write(deduplicated, f"{path}/batch")
        new_level = self._layout.read(self._spark, f"{path}/batch")
        sizes = dict(self._state["levels"])
        levels = {
            level_path: self._layout.read(
                self._spark, f"{self._output.path}/{level_path}"
            )
            for level_path in sizes
        }

        head_count = F.count("*").over(Window.partitionBy("head"))
        flagged = new_level.withColumn("shares_head", head_count > 1)
        match_dfs = [runs.filter("shares_head"), flagged.filter("shares_head")]
        for level in levels.values():
            match_dfs += [
                _semi_join_on_head(new_level, level),
                _semi_join_on_head(level, new_level),
            ]
        matches = reduce(DataFrame.union, map(_as_matches, match_dfs))
        matches.write.parquet(f"{path}/matches", compression="zstd")

        to_merge = [new_level]
        size = deduplicated.count()
        subdir = "batch"
        while sizes and next(reversed(sizes.values())) <= _LEVEL_RATIO * size:
            level_path, level_size = sizes.popitem()
            to_merge = [*to_merge, levels[level_path]]
            size = size + level_size
            subdir = "merged"
        if subdir == "merged":
            self._layout.write(
                _deduplicate_by_head(reduce(DataFrame.union, to_merge)),
                f"{path}/merged",
            )
        if size:
            sizes[f"{path.rpartition('/')[2]}/{subdir}"] = size
        state = {
            **self._state,
            "batches": [*self._state["batches"], name],
            "levels": sizes,
        }
        self._state_file(path).write_text(json.dumps(state))

    def _checked(self, segments: DataFrame, crowd: int) -> DataFrame:
        """Find repeated spans both within and across the parts of each head's segments."""
        min_length = self._settings["min_length"]
        parts = segments.groupBy("head", "part", "is_split").agg(
            F.collect_list(F.struct("doc_id", "start", "content")).alias("segments"),
            F.sum(F.length("content")).alias("bytes"),
        )
        find_repeats = partial(suffix_arrays.repeats_in_groups, min_length=min_length)
        local_spans = parts.mapInArrow(find_repeats, SPAN_SCHEMA)
        num_split_segments = segments.filter("is_split").count()
        if not num_split_segments:
            return local_spans
        num_shards = max(
            get_target_partitions(self._spark), math.ceil(num_split_segments / crowd)
        )
        scatter = partial(
            suffix_arrays.scatter_windows, min_length=min_length, shards=num_shards
        )
        windows = (
            parts.filter("is_split").mapInArrow(scatter, WINDOW_SCHEMA).groupBy("shard")
        )
        gather = suffix_arrays.repeats_in_shard
        return local_spans.union(
            windows.applyInArrow(lambda shard: gather(shard, min_length), SPAN_SCHEMA)
        )

    def _state_file(self, version_path: str) -> Location:
        return Location(self._spark, f"{version_path}/state.json")


def remove_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove the disjoint byte ranges found by `SuffixIndex.repeated_spans` from the documents.

    Returns:
        One row per document with `doc_id`, `n_bytes`, the sorted `spans` and the remaining bytes
        as `kept`. A span boundary may split a multi-byte character, so use `make_valid_utf8` to
        convert `kept` to text.
    """
    sorted_spans = F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans")
    spans_by_doc = broadcast_if_small(spans.groupBy("doc_id").agg(sorted_spans))
    joined = _document_bytes(documents).join(spans_by_doc, "doc_id", "left")
    joined = joined.withColumn("spans", F.coalesce("spans", F.array()))
    n_bytes = F.length("bytes").cast("long")
    kept_slices = F.zip_with(
        F.array_prepend(F.col("spans.end"), 0),
        F.array_append(F.col("spans.start"), n_bytes),
        lambda start, end: _slice_bytes(start, end - start).cast("string"),
    )
    kept_bytes = F.array_join(kept_slices, "").cast("binary")
    return joined.select(
        "doc_id", n_bytes.alias("n_bytes"), "spans", kept_bytes.alias("kept")
    )


def _semi_join_on_head(suffixes: DataFrame, other_suffixes: DataFrame) -> DataFrame:
    return suffixes.join(
        other_suffixes.select("head").hint("merge"), "head", "left_semi"
    )


def _as_matches(suffixes: DataFrame) -> DataFrame:
    start = (F.col("place") - F.col("before")).alias("start")
    return suffixes.select(
        F.xxhash64("head").alias("head"), "digest", "doc_id", start, "length"
    )


def _deduplicate_by_head(suffixes: DataFrame) -> DataFrame:
    """Keep one suffix per head. Suffixes that share a head are already recorded as matches."""
    row_number = F.row_number().over(
        Window.partitionBy("head").orderBy("doc_id", "place")
    )
    return suffixes.withColumn("number", row_number).filter("number = 1").drop("number")


def _duplicate_segments(matches: DataFrame, variants: DataFrame) -> DataFrame:
    """Return the spans of segments with an exact duplicate, salting hot keys to avoid skew."""
    duplicate_keys = variants.filter("repeats").select("head", "digest", "count")
    salts = compute_salts_from_counts(duplicate_keys, matches.count())
    duplicates = salted_join(matches, duplicate_keys, "doc_id", salts, "left_semi")
    return duplicates.select(
        "doc_id", "start", (F.col("start") + F.col("length")).alias("end")
    )


def _unresolved_segments(
    variants: DataFrame, crowd: int, scratch: ScratchSpace
) -> DataFrame:
    """Return one segment per variant for heads with a non-duplicated variant, split into parts."""
    heads = variants.groupBy("head").agg(
        F.count("*").alias("count"), F.every("repeats").alias("is_settled")
    )
    heads = scratch.materialize(heads.filter("NOT is_settled").drop("is_settled"))
    part_counts = heads.select("head", F.ceil(F.col("count") / crowd).alias("parts"))
    return salted_join(
        variants,
        part_counts,
        "digest",
        compute_salts_from_counts(heads, variants.count()),
    ).select(
        "head",
        F.pmod("digest", "parts").alias("part"),
        (F.col("parts") > 1).alias("is_split"),
        "segment.*",
    )


def _with_content(segments: DataFrame, documents: DataFrame) -> DataFrame:
    """Add each segment's bytes. A Bloom filter avoids shuffling most unmatched documents."""
    texts = apply_bloom_filter(_document_bytes(documents), segments.select("doc_id"))
    content = _slice_bytes(F.col("start"), F.col("length")).alias("content")
    return segments.join(texts.hint("merge"), "doc_id").select(
        *segments.columns, content
    )


def _merged(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = spans.withColumn(
        "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
    )
    with_group_id = flagged.withColumn("number", F.count_if("opens").over(window))
    bounds = F.min("start").alias("start"), F.max("end").alias("end")
    return with_group_id.groupBy("doc_id", "number").agg(*bounds).drop("number")


def _document_bytes(documents: DataFrame) -> DataFrame:
    return select_document_texts(documents).select(
        "doc_id", F.col("text").cast("binary").alias("bytes")
    )


def _slice_bytes(start: Column, length: Column) -> Column:
    return F.substring("bytes", (start + 1).cast("int"), length.cast("int"))
