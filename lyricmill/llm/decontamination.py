"""Detect benchmark contamination in training documents, allowing for word substitutions.

Both sides are hashed at every word using fixed masks that ignore some positions (spaced seeds:
Ma et al. 2002, Burkhardt and Kärkkäinen 2003). They are joined on the hash, and each candidate
match is verified by comparing the surrounding words. Only built-in Spark expressions are used.

Full texts are never shuffled. A Bloom filter of the benchmark seeds discards nearly all training
seeds during the scan, so only the remainder reach the join, each with a few words of context. The
join broadcasts the benchmark if it is small, and otherwise salts the most frequent seeds.
"""

from __future__ import annotations

import itertools
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lyricmill.llm.documents import (
    select_document_texts,
    text_or_empty,
    exclude_documents,
)
from lyricmill.operators.columns import with_column_evaluated_once
from lyricmill.operators.joins import skew_aware_join, apply_bloom_filter

_WORD = r"[\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class SpacedSeeds:
    """Overlap criteria and the spaced seed masks used to find candidate matches.

    A document overlaps a benchmark item if, in some alignment of their words, `window` consecutive
    positions contain at most `substitutions` that differ or fall outside either text. Items too
    short for this must match exactly. Items with fewer words than the shortest mask are ignored,
    as they are not evidence of contamination.

    Attributes:
        masks: Patterns in which `#` hashes a word and `-` skips it. They are rejected unless at
            least one still matches for every placement of the substitutions, which guarantees that
            no overlap is missed.
    """

    masks: tuple[str, ...] = ("##-####", "##--#-###")
    window: int = 13
    substitutions: int = 2

    def __post_init__(self):
        if not all(re.fullmatch("#([#-]*#)?", mask) for mask in self.masks):
            raise ValueError("a mask consists of # and -, and begins and ends with #")
        placements = [
            {shift + position for position in _mask_positions(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatches in itertools.combinations(
            range(self.window), self.substitutions
        ):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"the masks miss a window with substitutions at {mismatches}"
                )

    @property
    def span(self) -> int:
        """The length of the shortest mask."""
        return min(map(len, self.masks))

    @property
    def lead(self) -> int:
        """The maximum number of words by which a window can start before its seed."""
        return self.window - self.span


def find_overlaps(
    documents_df: DataFrame, benchmark_df: DataFrame, seeds: SpacedSeeds | None = None
) -> DataFrame:
    """Find verified overlaps between documents and benchmark items (`item_id`, `text`).

    Words are lowercased runs of letters and digits. Null and empty texts never match. Duplicate
    items count once, and all items with a null id are treated as a single item.

    Returns:
        One row per `doc_id`, `item_id` and `shift` (document word index minus item word index),
        with `first_word` and `last_word`, the zero-based document indices of the first and last
        matching words, and `equal_words`, the maximum number of matching words in one window.
    """
    seeds = seeds or SpacedSeeds()
    items_df = benchmark_df.select("item_id", text_or_empty("text").alias("text"))
    min_matches = F.least(F.size("words"), F.lit(seeds.window - seeds.substitutions))
    item_seeds_df = _with_seeds(items_df, seeds).select(
        "item_id",
        "seed",
        _seed_context(seeds).alias("expected"),
        min_matches.alias("needed"),
    )
    candidates_df = apply_bloom_filter(
        _with_seeds(select_document_texts(documents_df), seeds),
        item_seeds_df.select("seed"),
    )
    candidates_df = candidates_df.select(
        "doc_id", "seed", _seed_context(seeds).alias("found")
    )
    candidates_df = skew_aware_join(
        candidates_df, item_seeds_df, "seed", spread_by="doc_id"
    )

    positions = F.sequence(F.lit(0), F.lit(seeds.lead + seeds.window - 1))
    match_positions = F.filter(
        positions, lambda pos: F.col("found.words")[pos] == F.col("expected.words")[pos]
    )

    def get_window_matches(start: Column) -> Column:
        return F.filter(
            "agreeing", lambda pos: pos.between(start, start + seeds.window - 1)
        )

    window_matches = F.transform(
        F.sequence(F.lit(0), F.lit(seeds.lead)), get_window_matches
    )
    verified_df = with_column_evaluated_once(
        candidates_df, "agreeing", match_positions
    ).withColumn("equal", F.explode(window_matches))
    verified_df = verified_df.filter(F.size("equal") >= F.col("needed"))
    context_start = F.col("found.origin")
    shift = (context_start - F.col("expected.origin")).alias("shift")
    return verified_df.groupBy("doc_id", "item_id", shift).agg(
        F.min(context_start + F.array_min("equal")).alias("first_word"),
        F.max(context_start + F.array_max("equal")).alias("last_word"),
        F.max(F.size("equal")).alias("equal_words"),
    )


def contamination_report(
    documents_df: DataFrame, benchmark_df: DataFrame, seeds: SpacedSeeds | None = None
) -> DataFrame:
    """Report whether each document overlaps the benchmark, according to `find_overlaps`.

    Rows with a null `doc_id` are dropped, the rest are deduplicated by `doc_id`, and other columns
    are not read. If the benchmark is empty, no document is flagged.

    Returns:
        One row per document with `doc_id`, `contaminated`, `n_items` and `overlap_words`, the
        length of its longest overlap (0 if there is none).
    """
    overlap_stats = find_overlaps(documents_df, benchmark_df, seeds).groupBy("doc_id")
    overlap_stats = overlap_stats.agg(
        F.count_distinct(F.struct("item_id")).alias("n_items"),
        F.max(F.col("last_word") - F.col("first_word") + 1)
        .cast("long")
        .alias("overlap_words"),
    )
    report_df = (
        select_document_texts(documents_df)
        .select("doc_id")
        .join(overlap_stats, "doc_id", "left")
        .fillna(0)
    )
    is_contaminated = (F.col("n_items") > 0).alias("contaminated")
    return report_df.select("doc_id", is_contaminated, "n_items", "overlap_words")


def drop_contaminated(
    documents_df: DataFrame, benchmark_df: DataFrame, seeds: SpacedSeeds | None = None
) -> DataFrame:
    """Drop documents that overlap any benchmark item and return the rest unchanged."""
    overlaps_df = find_overlaps(documents_df, benchmark_df, seeds)
    return exclude_documents(documents_df, overlaps_df.select("doc_id").distinct())


def _mask_positions(mask: str) -> list[int]:
    return [position for position, char in enumerate(mask) if char == "#"]


def _with_seeds(texts_df: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Explode texts to one row per word position (`place`) and mask, adding `words` and `seed`.

    Spark's generated code passes `words` by reference, so the array is not copied for each row.
    """
    words = F.regexp_extract_all(F.lower("text"), F.lit(_WORD), 0)
    tokenized_df = (
        with_column_evaluated_once(texts_df, "words", words)
        .filter(F.size("words") >= seeds.span)
        .drop("text")
    )
    positions = F.sequence(F.lit(0), F.size("words") - seeds.span)
    exploded_df = tokenized_df.withColumn("place", F.explode(positions))
    hashes = [
        F.xxhash64(
            F.lit(mask_index), *(_word_at(offset) for offset in _mask_positions(mask))
        )
        for mask_index, mask in enumerate(seeds.masks)
    ]
    return exploded_df.withColumn("seed", F.explode(F.array(*hashes)))


def _seed_context(seeds: SpacedSeeds) -> Column:
    """Return a struct of the `words` in all windows around a seed and their start index, `origin`.

    Positions outside the text are null.
    """
    words = F.array(*(_word_at(offset) for offset in range(-seeds.lead, seeds.window)))
    return F.struct(words.alias("words"), (F.col("place") - seeds.lead).alias("origin"))


def _word_at(offset: int) -> Column:
    return F.get("words", F.col("place") + offset)
