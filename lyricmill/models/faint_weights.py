"""Linear model weights for weak terms, where the loss has far less curvature than the penalty.

In a large corpus nearly all terms are weak. The objective is almost an isotropic quadratic in their
weights, so one gradient step nearly reaches the minimum and they need not be updated on every pass.

Rows are stored in blocks of bounded size, one per bucket, so an iteration need not shuffle them.
A term's values are shuffled once per block that contains it. They are sent in single precision,
which has a negligible effect on the step direction.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lyricmill.models.huber_loss import to_list_array, to_matrix
from lyricmill.models.vocabulary import sql_array
from lyricmill.operators.vector_sums import sum_over_batches
from lyricmill.scratch import ScratchSpace
from lyricmill.sources.buckets import BucketLayout

_TERM_SUM_SCHEMA = "term string, sums array<float>, doc_count bigint"


class WeakTermWeights:
    """A table with one weight per weak term and optimization problem, initialized to zero.

    Attributes:
        squares: the squared L2 norm of the weights for each problem.
    """

    def __init__(self, problems: int, num_blocks: int, scratch: ScratchSpace):
        self._blocks, self._scratch = num_blocks, scratch
        self._weights: DataFrame | None = None
        self.squares = np.zeros(problems)

    def aim(
        self,
        df: DataFrame,
        residual_fn: Callable[[pa.RecordBatch], list],
        numbers: list[int],
    ) -> np.ndarray:
        """Compute the descent direction for each problem and return the squared norms.

        Args:
            df: the training rows, with a `block` column and their weak terms in `others`.
            residual_fn: returns the pseudo-residuals of a batch of rows, one vector per problem.
            numbers: the indices of those problems. The next `move` updates only these.
        """

        def sum_block(block: pa.Table) -> pa.Table:
            return _sum_block(block, np.hstack([*map(residual_fn, block.to_batches())]))

        self._numbers = numbers
        sums_df = df.groupBy("block").applyInArrow(
            sum_block, f"{_TERM_SUM_SCHEMA}, block int"
        )
        hashed_df = sums_df.withColumn(
            "part", F.pmod(F.xxhash64("term"), F.lit(self._blocks))
        )
        totals_df = hashed_df.groupBy("part").applyInArrow(
            _merge_block_sums, f"{_TERM_SUM_SCHEMA}, blocks array<int>"
        )
        if self._weights is None:
            directions_df = totals_df.withColumnRenamed("sums", "way")
        else:
            sql = sql_array(
                f"sums[{i}] - weights[{problem}]" for i, problem in enumerate(numbers)
            )
            joined_df = totals_df.join(
                self._weights.drop("doc_count").hint("merge"), "term"
            )
            directions_df = joined_df.withColumn(
                "way", F.expr(sql).cast("array<float>")
            ).drop("sums")
        self._ways = self._scratch.materialize(directions_df)
        vectors_df = self._ways.drop("term", "doc_count", "blocks")
        dot_products = partial(_direction_dot_products, numbers=numbers)
        self._products = sum_over_batches(
            vectors_df, self._blocks, dot_products
        ).reshape(2, -1)
        return self._products[0]

    def with_shifts(self, df: DataFrame) -> DataFrame:
        """Add a `shifts` column with each row's per-problem change in score for a full step."""
        problems = len(self._numbers)

        def add_shifts(block: pa.Table, directions: pa.Table) -> pa.Table:
            return _add_margin_shifts(block, directions, problems)

        directions_df = self._ways.select(
            F.explode("blocks").alias("block"), "term", "way"
        )
        schema = df.withColumn("shifts", F.lit(None).cast("array<double>")).schema
        cogrouped = df.groupBy("block").cogroup(directions_df.groupBy("block"))
        return store_blocks(
            cogrouped.applyInArrow(add_shifts, schema), self._blocks, self._scratch
        )

    def squares_after(self, step_sizes: np.ndarray) -> np.ndarray:
        """Return the squared weight norms that would result from the given step sizes."""
        deltas = step_sizes**2 * self._products[0] + 2 * step_sizes * self._products[1]
        return self.squares[self._numbers] + deltas

    def move(self, shifted_df: DataFrame, step_sizes: np.ndarray) -> DataFrame:
        """Take a step in each active problem and return the rows with updated `faint_scores`."""
        self.squares[self._numbers] = self.squares_after(step_sizes)
        weights = self._moved(self._ways, "weights", "way", step_sizes)
        self._weights = self._ways.select("term", "doc_count", weights.alias("weights"))
        scores = self._moved(shifted_df, "faint_scores", "shifts", step_sizes)
        return shifted_df.withColumn("faint_scores", scores).drop("shifts")

    def weights_from(self, min_docs: int) -> DataFrame:
        """Return (term, weights) rows for terms that occur in at least `min_docs` documents."""
        return self._weights.filter(F.col("doc_count") >= min_docs).drop("doc_count")

    def _moved(
        self, df: DataFrame, base_col: str, delta_col: str, step_sizes: np.ndarray
    ) -> Column:
        """Return `base_col + delta_col * step_sizes`, treating a missing `base_col` as zeros."""
        has_base = base_col in df.columns
        elements = [
            f"{base_col}[{n}]" if has_base else "0" for n in range(len(self.squares))
        ]
        for i, (problem, step_size) in enumerate(zip(self._numbers, step_sizes)):
            elements[problem] += f" + {delta_col}[{i}] * {step_size}D"
        return F.expr(sql_array(elements))


def store_blocks(df: DataFrame, num_blocks: int, scratch: ScratchSpace) -> DataFrame:
    """Store rows already partitioned by `block` as buckets, so grouping by it needs no shuffle."""
    return BucketLayout.of(df, "block", num_blocks).store(
        df, scratch.path(), in_place=True
    )


def _sum_block(block: pa.Table, residuals: np.ndarray) -> pa.Table:
    row_indices, terms, values = _entries(block)
    sums = _sums_by_term(
        terms, (residual[row_indices] * values for residual in residuals)
    )
    return sums.append_column("block", pa.repeat(block["block"][0], len(sums)))


def _merge_block_sums(by_block: pa.Table) -> pa.Table:
    terms = by_block["term"].combine_chunks().dictionary_encode()
    sums = _sums_by_term(
        terms, _iter_problem_columns(by_block["sums"]), by_block["doc_count"].to_numpy()
    )
    codes = terms.indices.to_numpy()
    offsets = np.append(0, np.cumsum(np.bincount(codes))).astype(np.int32)
    block_ids = by_block["block"].to_numpy()[np.argsort(codes)]
    return sums.append_column("blocks", pa.ListArray.from_arrays(offsets, block_ids))


def _sums_by_term(
    terms: pa.DictionaryArray,
    columns: Iterable[np.ndarray],
    counts: np.ndarray | None = None,
) -> pa.Table:
    codes = terms.indices.to_numpy().astype(np.intp)
    sums = to_list_array(
        [np.bincount(codes, column).astype(np.float32) for column in columns]
    )
    doc_counts = np.bincount(codes, counts).astype(np.int64)
    return pa.table({"term": terms.dictionary, "sums": sums, "doc_count": doc_counts})


def _direction_dot_products(batch: pa.RecordBatch, numbers: list[int]) -> np.ndarray:
    """Return each direction's squared norm, followed by each one's dot product with the weights."""
    direction = to_matrix(batch["way"]).astype(float)
    weights = (
        to_matrix(batch["weights"])[:, numbers]
        if "weights" in batch.column_names
        else 0.0
    )
    return np.append(
        (direction * direction).sum(axis=0), (direction * weights).sum(axis=0)
    )


def _add_margin_shifts(
    block: pa.Table, directions: pa.Table, problems: int
) -> pa.Table:
    row_indices, terms, values = _entries(block)
    shifts = np.zeros((problems, len(block)))
    if len(directions):
        term_indices = pc.index_in(
            terms.dictionary, value_set=directions["term"].combine_chunks()
        )
        term_indices = term_indices.take(terms.indices).to_numpy().astype(np.intp)
        for shift, direction in zip(shifts, _iter_problem_columns(directions["way"])):
            shift += np.bincount(
                row_indices, direction[term_indices] * values, len(block)
            )
    return block.append_column("shifts", to_list_array(shifts))


def _entries(block: pa.Table) -> tuple[np.ndarray, pa.DictionaryArray, np.ndarray]:
    """Flatten the `others` column into parallel arrays of row indices, terms and values."""
    weak_terms = block["others"].combine_chunks()
    entries = weak_terms.flatten()
    terms = entries.field("term").dictionary_encode()
    return (
        weak_terms.value_parent_indices().to_numpy(),
        terms,
        entries.field("value").to_numpy(),
    )


def _iter_problem_columns(list_array: pa.ChunkedArray) -> Iterable[np.ndarray]:
    """Iterate over a list array as matrix columns, without copying the whole matrix at once."""
    transposed_chunks = [
        to_matrix(chunk).T for chunk in list_array.chunks if len(chunk)
    ]
    return map(np.concatenate, zip(*transposed_chunks))
