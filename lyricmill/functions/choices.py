"""Class selection by argmax or majority vote. Ties always resolve to the smallest class."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lyricmill.functions.arrays import let

# Scores within this tolerance are tied, so floating-point summation order cannot change the class.
SCORE_TOLERANCE = 1e-9


def best_place(scores: Column, tolerance: float = SCORE_TOLERANCE) -> Column:
    """Return the first 0-based index within `tolerance` of the max score; -1 if all are null."""

    def find_first_match(best: Column) -> Column:
        return F.array_position(
            F.transform(scores, lambda score: score >= best - tolerance), True
        )

    return (let(F.array_max(scores), find_first_match) - 1).cast("int")


def mask_score_at(scores: Column, index: Column) -> Column:
    """Set the score at a 0-based index to null, excluding that class from selection."""
    return F.transform(scores, lambda score, i: F.when(i != index, score))


def count_votes(ballots: Column, label: Column) -> Column:
    """Count the votes for `label`."""
    return F.size(F.filter(ballots, lambda vote: vote == label))


def majority(ballots: Column) -> Column:
    """Return the most frequent non-null vote in an array of per-model votes, or null if none."""
    vote_counts = F.transform(
        F.array_distinct(F.array_compact(ballots)),
        lambda label: F.struct(-count_votes(ballots, label), label.alias("choice")),
    )
    return F.array_min(vote_counts)["choice"]
