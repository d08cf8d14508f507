"""One-versus-rest linear models with modified Huber loss and an L2 penalty.

Training runs a single L-BFGS optimization over all terms that occur in two or more documents, and
stops when the gradient certifies that every objective is close to its minimum. Singleton terms,
which occur in only one document, are solved in closed form per row (see `huber_loss`).

The solver needs only inner products, so the weights can be distributed. Weights of the most
frequent terms are broadcast, up to a budget, and the rest stay in a table (see `joined_weights`).
The budget therefore affects data movement, but not the solver's steps or its stopping point.

In a large corpus, the passes cover only terms that contribute significant curvature. Documents are
unit vectors, so the number of such terms is bounded regardless of corpus size. The remaining weak
terms are trained in a few rounds between the passes (see `faint_weights`), and the convergence
bound covers them too.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lyricmill.models.classifier import Scorer
from lyricmill.models.faint_weights import WeakTermWeights, store_blocks
from lyricmill.models.huber_loss import Problem, SparseRows, to_list_array
from lyricmill.models.joined_weights import JoinedWeights
from lyricmill.models.quasi_newton import NUM_SLOTS, VectorFreeLbfgs
from lyricmill.models.row_encoding import encode_rows
from lyricmill.models.term_table import TermTable, measure_bands
from lyricmill.models.vocabulary import TrainingSet, Vocabulary, sql_array
from lyricmill.models.weight_slices import Step, WeightSlice
from lyricmill.operators.vector_sums import sum_over_batches
from lyricmill.scratch import ScratchSpace, materialize
from lyricmill.session import get_task_slots
from lyricmill.sources.buckets import bucket_label

logger = logging.getLogger(__name__)

DEFAULT_PENALTY = 0.0001

# Absolute tolerance on the optimality gap, so training stops even if the objective is near zero.
_GAP_TOLERANCE = 5e-5
# Minimum work (matrix entries times problems) that justifies a separate task.
_WORK_PER_TASK = 2_000_000
# Maximum matrix entries per task, about 100 MB.
_ENTRIES_PER_TASK = 8_000_000
# Problems are solved in groups so their weights fit the broadcast budget. This is the minimum size.
_MIN_PROBLEMS_PER_ROUND = 8
# Limits per `WeakTermWeights` block: matrix entries, and matrix entries times problems.
_ENTRIES_PER_BLOCK = 3_000_000
_WORK_PER_BLOCK = 2**28
# Line search candidates for the weak-term weights, as fractions of the full update.
_STEP_SIZES = np.append(0.0, 0.75 ** np.arange(16))
# If not converged after this many rounds, restart with `faint_share` divided by the factor below.
_MOST_ROUNDS = 6
_FAINT_LIMIT_CUT = 16


class ConvergenceError(RuntimeError):
    """Training reached the pass limit before every objective was within the tolerance."""


class _StalledError(Exception):
    """Weak terms are too correlated to converge, e.g. those of a heavily duplicated long text."""

    def __init__(self, passes: int):
        super().__init__(passes)
        self.passes = passes


@dataclass(frozen=True)
class ModifiedHuber:
    """Minimises, for each class, the mean weighted loss plus `alpha * |w|**2 / 2`.

    Attributes:
        alpha: the L2 penalty on the weights. The bias is not penalised.
        balanced: weight the positive rows by n / (classes * class size) instead of 1.
        tolerance: the relative amount by which an objective may exceed its minimum.
        max_passes: the pass limit per model. Training raises `ConvergenceError` on reaching it.
        broadcast_weights: the maximum number of weights broadcast per pass. Training holds
            twenty times as many values on the driver.
        faint_share: with at least 1 / alpha documents, a term is weak if its "balanced_mass" per
            document is below this fraction of alpha. At most 2 / (alpha * faint_share) vocabulary
            terms are not weak.
    """

    alpha: float = DEFAULT_PENALTY
    balanced: bool = True
    tolerance: float = 0.04
    max_passes: int = 400
    broadcast_weights: int = 2**21
    faint_share: float = 0.05

    statistics: ClassVar[tuple[str, ...]] = ("mass", "square_mass", "balanced_mass")

    def add_weights(
        self, table: DataFrame, name: str, training: TrainingSet, vocabulary: Vocabulary
    ) -> tuple[DataFrame, Scorer]:
        """Add the column `name`, with one weight per class, to the term statistics table."""
        problems = self.problems(training.class_sizes, self.alpha)
        if not problems:
            return table.withColumn(name, F.expr(sql_array([]))), Scorer([])
        weights, biases = self.solve(problems, training, vocabulary)
        return table.join(
            weights.toDF("term", name).hint("merge"), "term", "left"
        ), Scorer(biases)

    def problems(
        self, class_sizes: Sequence[int], alpha: float, held_out: int | None = None
    ) -> list[Problem]:
        """Build a one-versus-rest problem per class. `class_sizes` excludes the `held_out` fold."""
        if alpha <= 0:
            raise ValueError("alpha must be positive")
        num_examples = max(sum(class_sizes), 1)
        num_classes = sum(size > 0 for size in class_sizes)

        def get_class_weight(size: int) -> float:
            return (
                num_examples / (num_classes * size) if self.balanced and size else 1.0
            )

        return [
            Problem(
                class_no, size, get_class_weight(size), num_examples, alpha, held_out
            )
            for class_no, size in enumerate(class_sizes)
        ]

    def solve(
        self,
        problems: Sequence[Problem],
        training: TrainingSet,
        vocabulary: Vocabulary,
        list_singletons: bool = True,
    ) -> tuple[DataFrame, list[float]]:
        """Solve the problems together and return (term, weights) rows and one bias per problem.

        All terms are trained, but singleton terms are returned only if `list_singletons` is set.
        """
        try:
            with ScratchSpace(training.rows.sparkSession, "training") as scratch:
                trainer = _Trainer(self, problems, training, vocabulary, scratch)
                results = [
                    trainer.train(
                        problems[start : start + trainer.width], list_singletons
                    )
                    for start in range(0, len(problems), trainer.width)
                ]
        except _StalledError as error:
            share = self.faint_share / _FAINT_LIMIT_CUT
            passes = self.max_passes - error.passes
            retry_model = replace(self, faint_share=share, max_passes=passes)
            return retry_model.solve(problems, training, vocabulary, list_singletons)
        weights = results[0][0]
        for next_weights, _ in results[1:]:
            joined = weights.join(next_weights.toDF("term", "later"), "term")
            weights = joined.select(
                "term", F.concat("weights", "later").alias("weights")
            )
        return weights, [bias for _, biases in results for bias in biases]


@dataclass
class _SolverState:
    """Optimization state for one problem.

    Attributes:
        solution: the slot of the point at which the passes converged, or None until they do.
        value, gap: the objective at the last trial point, and an upper bound on how much further
            passes can reduce it.
        faint_squares: the squared L2 norm of the weak-term weights.
        floor: a lower bound on the objective for any weak-term weights.
    """

    problem: Problem
    tolerance: float
    descent: VectorFreeLbfgs = field(default_factory=VectorFreeLbfgs)
    centres: np.ndarray = field(default_factory=lambda: np.zeros(2 * NUM_SLOTS))
    solution: int | None = None
    value: float = math.inf
    gap: float = math.inf
    faint_squares: float = 0.0
    floor: float = 0.0

    def step(self) -> Step:
        is_active = self.solution is None
        mixture = (
            self.descent.mixture if is_active else np.eye(2 * NUM_SLOTS)[self.solution]
        )
        return Step(self.problem.number, self.problem.alpha, mixture, self.descent.slot)

    def observe(self, loss: float, measures: np.ndarray, share: float) -> None:
        """Update the state from the trial point's mean loss and the summed `WeightSlice.measure`.

        The penalty makes the objective strongly convex, so the gradient bounds the optimality gap.
        The bound treats the bias as a weight, since the loss gives it far more curvature than a
        penalty would. The passes stop once the bound is within `share` of the tolerance.
        """
        (weight_norm_sq, grad_norm_sq), products = measures[:2], measures[2:].reshape(
            3, -1
        )
        self.value = loss + self.problem.alpha / 2 * (
            weight_norm_sq + self.faint_squares
        )
        self.gap, self.centres = grad_norm_sq / (2 * self.problem.alpha), products[2]
        if self.gap <= share * self._allowance(self.value - self.gap):
            self.solution = self.descent.slot
        else:
            self.descent.observe(self.value, products[:2])

    def choose_stride(
        self, update_norm_sq: float, losses: np.ndarray, norms_sq: np.ndarray
    ) -> int:
        """Return the index of the best step size, given each one's mean loss and `faint_squares`.

        The weak-term gradient is alpha times as long as the full update, whose squared norm is
        `update_norm_sq`.
        """
        half_alpha = self.problem.alpha / 2
        self.floor = max(
            self.floor, self.value - self.gap - half_alpha * update_norm_sq
        )
        values = losses + half_alpha * norms_sq
        best = int(np.argmin(values))
        self.value, self.faint_squares = (
            self.value + values[best] - values[0],
            norms_sq[best],
        )
        return best

    def resume_unless_proven(self) -> None:
        """Restart L-BFGS from the current solution if the gap may still exceed the tolerance."""
        if self.value - self.floor > self._allowance(self.floor):
            self.descent, self.solution = VectorFreeLbfgs(self.solution), None

    def _allowance(self, minimum: float) -> float:
        return self.tolerance * max(minimum, 0.0) + _GAP_TOLERANCE


class _Trainer:
    """Encodes the training rows and solves up to `width` problems at a time.

    The `others` column holds the terms excluded from the L-BFGS passes: the weak terms if there are
    any, otherwise the singleton terms.
    """

    def __init__(
        self,
        options: ModifiedHuber,
        problems: Sequence[Problem],
        training: TrainingSet,
        vocabulary: Vocabulary,
        scratch: ScratchSpace,
    ):
        self.options = options
        self.spark = training.rows.sparkSession
        terms = vocabulary.statistics.filter(~F.col("term").isin(training.common_terms))
        scaled_alpha = training.size * min(problem.alpha for problem in problems)
        is_weak = F.col("balanced_mass") < options.faint_share * scaled_alpha
        self.has_faint_terms = scaled_alpha >= 1 and not terms.filter(is_weak).isEmpty()
        table, min_docs = vocabulary.table, 2
        if self.has_faint_terms:
            terms = terms.filter(~is_weak)
            table = TermTable(terms, measure_bands(terms))
            min_docs = 1

        width = options.broadcast_weights // max(table.terms_from(min_docs), 1)
        self.width = width = min(max(width, _MIN_PROBLEMS_PER_ROUND), len(problems))
        cutoff = max(
            table.frequent_from(width, options.broadcast_weights // width), min_docs
        )
        mean = F.col("mass") / training.size
        variance = F.col("square_mass") / training.size - mean * mean
        columns = "term", mean.alias("mean"), variance.alias("variance")
        self.frequent = (
            terms.filter(F.col("doc_count") >= cutoff).select(*columns).toArrow()
        )
        self.frequent = self.frequent.sort_by("term")

        num_entries = vocabulary.table.postings()
        parallelism = min(
            num_entries * width // _WORK_PER_TASK + 1, get_task_slots(self.spark)
        )
        self.tasks = max(parallelism, math.ceil(num_entries / _ENTRIES_PER_TASK))
        entries_per_block = min(_ENTRIES_PER_BLOCK, _WORK_PER_BLOCK / width)
        self.blocks = max(self.tasks, math.ceil(num_entries / entries_per_block))
        self.rows = self._store(training, scratch)
        self.joined = None
        rare_terms = terms.filter(
            F.col("doc_count").between(min_docs, cutoff - 1)
        ).select(*columns)
        if cutoff > min_docs and not rare_terms.isEmpty():
            self.joined = JoinedWeights(rare_terms, self.rows, self.tasks, scratch)
            term_values = F.transform("others", lambda entry: entry.dropFields("slot"))
            others = F.array_except(term_values, F.coalesce("joined", F.array()))
            self.rows = self.joined.rows.withColumn("others", others)
        if self.has_faint_terms:
            self.rows = self.rows.withColumn("stiffness", F.lit(0.0))

    def train(
        self, problems: Sequence[Problem], list_singletons: bool
    ) -> tuple[DataFrame, list[float]]:
        """Return rows of (term, weights) and the biases, both in the order of the problems."""
        indexed_problems = [
            replace(problem, number=i) for i, problem in enumerate(problems)
        ]
        states = [
            _SolverState(problem, self.options.tolerance)
            for problem in indexed_problems
        ]
        weights = self._starting_weights(problems)
        if self.joined:
            self.joined.start(len(problems))
        self.passes, other_weights = 0, None
        scratch = ScratchSpace(self.spark, "faint")
        try:
            self._descend(self.rows, weights, states)
            if self.has_faint_terms:
                weak_weights = WeakTermWeights(len(problems), self.blocks, scratch)
                self._alternate(weights, states, weak_weights)
                other_weights = weak_weights.weights_from(1 if list_singletons else 2)
            elif list_singletons:
                other_weights = self._singletons(weights, states)
            logger.info(
                "%d linear models converged in %d passes", len(problems), self.passes
            )
            return self._solutions(weights, states, other_weights)
        finally:
            scratch.release()
            if self.joined:
                self.joined.release()

    def _descend(
        self, rows: DataFrame, weights: WeightSlice, states: list[_SolverState]
    ) -> None:
        """Run L-BFGS passes until every problem has a solution."""
        rows = rows.drop("block", "others")
        if not self.joined:
            rows = rows.drop("id").persist()
        try:
            while unsolved := [state for state in states if state.solution is None]:
                self._count_passes(1, unsolved)
                self._pass(rows, weights, unsolved)
        finally:
            rows.unpersist()

    def _alternate(
        self,
        weights: WeightSlice,
        states: list[_SolverState],
        weak_weights: WeakTermWeights,
    ) -> None:
        """Alternate weak-term updates and L-BFGS passes until all problems have converged."""
        rows = self.rows
        for round_no in range(_MOST_ROUNDS):
            if round_no:
                rows = self.joined.bucketed(rows) if self.joined else rows
                self._descend(rows, weights, states)
            self._count_passes(3, states)
            rows = self._round(rows, weights, states, weak_weights)
            for state in states:
                state.resume_unless_proven()
            states = [state for state in states if state.solution is None]
            logger.info(
                "%d linear models are open after %d passes", len(states), self.passes
            )
            if not states:
                return
        raise _StalledError(self.passes)

    def _count_passes(self, passes: int, states: list[_SolverState]) -> None:
        self.passes += passes
        if self.passes >= self.options.max_passes:
            raise ConvergenceError(
                f"{len(states)} models need over {self.passes} passes"
            )

    def _store(self, training: TrainingSet, scratch: ScratchSpace) -> DataFrame:
        """Encode and store the rows. Blocks are shuffled before encoding, as texts are smaller."""
        if not self.has_faint_terms:
            return scratch.materialize(self._encode(training))
        block = bucket_label(self.spark, self.blocks, *training.key)
        encoded = self._encode(
            training.repartitioned(self.blocks, block), block.alias("block")
        )
        return store_blocks(encoded, self.blocks, scratch)

    def _encode(self, training: TrainingSet, *passthrough_cols: Column) -> DataFrame:
        """Split each unit vector into frequent terms (by index) and `others` (by term)."""
        encoded = encode_rows(
            training,
            self.frequent["term"].combine_chunks(),
            *passthrough_cols,
            "class_no",
            "fold" if "fold" in training.rows.columns else F.lit(0).alias("fold"),
        )
        return encoded.select(F.monotonically_increasing_id().alias("id"), "*")

    def _starting_weights(self, problems: Sequence[Problem]) -> WeightSlice:
        """Return zero weights for the frequent terms, followed by the optimal bias for them."""
        num_terms = len(self.frequent)
        vectors = np.zeros((len(problems), 2 * NUM_SLOTS, num_terms + 1))
        for i, problem in enumerate(problems):
            pos_weight = problem.class_weight * problem.class_size
            neg_weight = problem.examples - problem.class_size
            vectors[i, 0, -1] = (pos_weight - neg_weight) / (pos_weight + neg_weight)
        mean = self.frequent["mean"].to_numpy()
        variance = self.frequent["variance"].to_numpy()
        penalty_mask = np.append(np.ones(num_terms), 0.0)
        return WeightSlice(
            np.append(mean, 0.0), np.append(variance, 1.0), vectors, penalty_mask
        )

    def _pass(
        self, rows: DataFrame, weights: WeightSlice, states: list[_SolverState]
    ) -> None:
        """Evaluate the loss and gradient at each problem's trial point and update its state."""
        steps = [state.step() for state in states]
        problems, points = _get_trial_points(weights, states)
        points_bc = self.spark.sparkContext.broadcast(points)

        def evaluate_batch(batch: pa.RecordBatch) -> np.ndarray:
            sparse = SparseRows(batch)
            pairs = zip(problems, points_bc.value)
            return np.concatenate(
                [p.loss_and_gradient(sparse, point) for p, point in pairs]
            )

        try:
            if self.joined:
                rows = self.joined.scored_rows(rows, steps)
            length = sum(map(len, points))
            sums = sum_over_batches(
                rows.drop("joined"), self.tasks, evaluate_batch, length
            )
            sums = sums.reshape(len(steps), -1)
            steps = [
                step._replace(bias_slope=loss_grad[-1])
                for step, loss_grad in zip(steps, sums)
            ]
            for step, loss_grad in zip(steps, sums):
                weights.record(step, loss_grad[1:])
            measures = np.array([weights.measure(step) for step in steps])
            if self.joined:
                gradients_df = _with_loss_gradients(
                    rows, ["joined"], problems, points_bc
                )
                measures += self.joined.record(steps, gradients_df)
        finally:
            points_bc.destroy()
        # Reserve most of the tolerance for the suboptimality of the weak-term weights.
        share = 0.25 if self.has_faint_terms else 1.0
        for state, loss_grad, step_measures in zip(states, sums, measures):
            state.observe(loss_grad[0], step_measures, share)

    def _round(
        self,
        rows: DataFrame,
        weights: WeightSlice,
        states: list[_SolverState],
        weak_weights: WeakTermWeights,
    ) -> DataFrame:
        """Take a line-searched gradient step on the weak-term weights and return updated rows."""
        problems, points = _get_trial_points(weights, states)
        points_bc = self.spark.sparkContext.broadcast(points)

        def evaluate_batch(batch: pa.RecordBatch) -> np.ndarray:
            sparse = SparseRows(batch)
            pairs = zip(problems, points_bc.value)
            return np.ravel(
                [p.shifted_losses(sparse, point, _STEP_SIZES) for p, point in pairs]
            )

        try:
            if self.joined:
                rows = self.joined.scored_rows(rows, [state.step() for state in states])
            gradient_fn = partial(
                _compute_loss_gradients, problems=problems, points=points_bc
            )
            update_norms_sq = weak_weights.aim(
                rows, gradient_fn, [problem.number for problem in problems]
            )
            rows = weak_weights.with_shifts(rows)
            losses = sum_over_batches(
                rows.drop("others", "joined"), self.tasks, evaluate_batch
            )
        finally:
            points_bc.destroy()
        losses = losses.reshape(len(states), -1)
        norms_sq = weak_weights.squares_after(_STEP_SIZES[:, None])
        best_indices = [
            *map(
                _SolverState.choose_stride, states, update_norms_sq, losses, norms_sq.T
            )
        ]
        return weak_weights.move(rows.drop("offsets"), _STEP_SIZES[best_indices])

    def _singletons(
        self, weights: WeightSlice, states: list[_SolverState]
    ) -> DataFrame:
        """Return rows of (term, weights) for the terms that occur in only one document."""
        rows, (problems, points) = self.rows, _get_trial_points(weights, states)
        if self.joined:
            rows = self.joined.scored_rows(rows, [state.step() for state in states])
        gradients_df = _with_loss_gradients(
            rows, ["others"], problems, self.spark.sparkContext.broadcast(points)
        )
        term_weights = F.transform("pulls", lambda coef: coef * F.col("value"))
        return gradients_df.select("pulls", F.inline("others")).select(
            "term", term_weights
        )

    def _solutions(
        self,
        weights: WeightSlice,
        states: list[_SolverState],
        other_weights: DataFrame | None,
    ) -> tuple[DataFrame, list[float]]:
        _, points = _get_trial_points(weights, states)
        frequent_weights = to_list_array([point[:-1] for point in points])
        table = pa.table({"term": self.frequent["term"], "weights": frequent_weights})
        table = self.spark.createDataFrame(table)
        if self.joined:
            table = table.union(self.joined.trial([state.step() for state in states]))
        if other_weights is not None:
            table = table.union(other_weights)
        return materialize(table, "weights"), [float(point[-1]) for point in points]


def _get_trial_points(
    weights: WeightSlice, states: list[_SolverState]
) -> tuple[list[Problem], list]:
    """Return a pass's problems and each one's frequent-term weights and bias for uncentred rows."""
    points = [weights.trial(state.step()) for state in states]
    for state, point in zip(states, points):
        point[-1] -= state.step().mixture @ state.centres
    return [replace(state.problem, step_no=i) for i, state in enumerate(states)], points


def _compute_loss_gradients(
    batch: pa.RecordBatch, problems: list[Problem], points: Broadcast
) -> list[np.ndarray]:
    sparse = SparseRows(batch)
    return [
        problem.pulls(sparse, point) for problem, point in zip(problems, points.value)
    ]


def _with_loss_gradients(
    rows: DataFrame,
    passthrough_cols: list[str],
    problems: list[Problem],
    points: Broadcast,
) -> DataFrame:
    """Select `passthrough_cols` and add `pulls`: the row's dual coefficient at each trial point."""

    def append_dual_coefs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dual_coefs = to_list_array(_compute_loss_gradients(batch, problems, points))
            yield batch.select(passthrough_cols).append_column("pulls", dual_coefs)

    placeholder_col = F.lit(None).cast("array<double>").alias("pulls")
    return rows.mapInArrow(
        append_dual_coefs, rows.select(*passthrough_cols, placeholder_col).schema
    )
