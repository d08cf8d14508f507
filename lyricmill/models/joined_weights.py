"""Linear model weights that exceed the broadcast budget and are joined to the rows instead."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lyricmill.functions.arrays import array_sum
from lyricmill.models.huber_loss import to_list_array, to_matrix
from lyricmill.models.quasi_newton import NUM_SLOTS
from lyricmill.models.vocabulary import sql_array
from lyricmill.models.weight_slices import Step, WeightSlice
from lyricmill.operators.vector_sums import sum_over_batches
from lyricmill.scratch import ScratchSpace
from lyricmill.sources.buckets import BucketLayout


class JoinedWeights:
    """A table of `WeightSlice` rows, bucketed by term like the postings that it is joined to.

    It holds only the rarer terms, so the join has no hot keys. A pass shuffles only per-row and
    per-term sums, not the table or the training rows.

    Args:
        terms: rows of (term, mean, variance).
        rows: the training rows, with a unique `id` and `others`, an array of (term, value).
        scratch: storage for the tables that are needed throughout training.

    Attributes:
        rows: the training rows with these terms added as `joined` and excluded from `stiffness`.
    """

    def __init__(
        self, terms: DataFrame, rows: DataFrame, buckets: int, scratch: ScratchSpace
    ):
        self._terms = terms
        self._buckets = buckets
        self._scratch = scratch
        self._superseded: list[ScratchSpace] = []
        postings = rows.select("id", F.inline("others")).join(
            terms, "term", "left_semi"
        )
        self._postings = self._store(postings, "term", scratch)
        terms_by_row = self._postings.groupBy("id").agg(
            F.collect_list(F.struct("term", "value")).alias("joined")
        )
        joined_norm_sq = F.coalesce(sum_squared_values("joined"), F.lit(0.0))
        rows = rows.join(terms_by_row, "id", "left")
        rows = rows.withColumn(
            "stiffness", F.greatest(F.col("stiffness") - joined_norm_sq, F.lit(0.0))
        )
        self.rows = self.bucketed(rows)

    def bucketed(self, rows: DataFrame) -> DataFrame:
        """Store training rows bucketed by `id`, so that `scored_rows` avoids shuffling them."""
        return self._store(rows, "id", self._scratch)

    def start(self, problems: int) -> None:
        """Initialize all weights to zero for the given number of problems."""
        zeros = F.array_repeat(F.lit(0.0), problems * 2 * NUM_SLOTS)
        self._state = self._terms.withColumn("vectors", zeros)

    def trial(self, steps: Sequence[Step]) -> DataFrame:
        """Return the trial points as rows of (term, weights), with one weight per step."""

        def compute_weights(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                weights = to_list_array(
                    [*map(WeightSlice.from_batch(batch).trial, steps)]
                )
                yield pa.record_batch({"term": batch["term"], "weights": weights})

        return self._state.mapInArrow(
            compute_weights, "term string, weights array<double>"
        )

    def scored_rows(self, rows: DataFrame, steps: Sequence[Step]) -> DataFrame:
        """Add `offsets`: the contribution of these terms to each row's score, for each step."""
        weighted = self._postings.join(self.trial(steps).hint("merge"), "term")
        offsets = weighted.groupBy("id").agg(
            weighted_sums("weights", len(steps)).alias("offsets")
        )
        self._superseded.append(ScratchSpace(rows.sparkSession, "offsets"))
        offsets = self._store(offsets, "id", self._superseded[-1]).hint("merge")
        scored = rows.join(offsets, "id", "left")
        return scored.withColumn("offsets", _coalesce_to_zeros("offsets", len(steps)))

    def record(self, steps: Sequence[Step], gradients_df: DataFrame) -> np.ndarray:
        """Apply `WeightSlice.record` using the rows' `pulls`, and return each step's measures."""

        def update_vectors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                weights = WeightSlice.from_batch(batch)
                for step, dual_sums in zip(steps, to_matrix(batch["pulls"]).T):
                    weights.record(step, -step.alpha * dual_sums)
                term_stats = batch.drop_columns(["vectors", "pulls"])
                yield term_stats.append_column("vectors", weights.stored_vectors())

        def measure_batch(batch: pa.RecordBatch) -> np.ndarray:
            return np.concatenate([*map(WeightSlice.from_batch(batch).measure, steps)])

        by_term = gradients_df.select("pulls", F.inline("joined")).groupBy("term")
        sums = by_term.agg(weighted_sums("pulls", len(steps)).alias("pulls"))
        pending = self._state.join(sums.hint("merge"), "term", "left")
        pending = pending.withColumn("pulls", _coalesce_to_zeros("pulls", len(steps)))
        pass_scratch = ScratchSpace(gradients_df.sparkSession, "weights")
        # From the second pass on, every task holds exactly one bucket.
        in_place = any(step.slot for step in steps)
        updated = pending.mapInArrow(update_vectors, self._state.schema)
        self._state = self._store(updated, "term", pass_scratch, in_place)
        self.release()
        self._superseded.append(pass_scratch)
        return sum_over_batches(self._state, self._buckets, measure_batch).reshape(
            len(steps), -1
        )

    def release(self) -> None:
        """Delete the scratch tables of the last pass."""
        while self._superseded:
            self._superseded.pop().release()

    def _store(
        self, rows: DataFrame, key: str, scratch: ScratchSpace, in_place: bool = False
    ) -> DataFrame:
        return BucketLayout.of(rows, key, self._buckets).store(
            rows, scratch.path(), in_place
        )


def weighted_sums(array_col: str, width: int) -> Column:
    """Aggregate an array column into its element-wise sum, weighting each row by its `value`."""
    return F.expr(sql_array(f"sum(value * {array_col}[{i}])" for i in range(width)))


def sum_squared_values(entries_col: str) -> Column:
    """Return the sum of squares of the `value` field in an array of structs."""
    return array_sum(F.transform(f"{entries_col}.value", lambda value: value * value))


def _coalesce_to_zeros(array_col: str, width: int) -> Column:
    return F.coalesce(array_col, F.array_repeat(F.lit(0.0), width))
