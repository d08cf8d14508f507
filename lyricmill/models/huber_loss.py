"""The modified Huber loss (Zhang, 2004) on one Arrow batch of sparse rows.

At margin z, the loss is the maximum of `a * (1 - z) - a**2 / 4` over a dual variable `a` in
[0, 4]: zero for z >= 1, quadratic down to z = -1 and linear below that. At the optimum, each weight
is the sum over rows of the term's value times the row's dual coefficient (`pulls`), which is its
signed and scaled dual variable. Singleton terms, which occur in only one row, therefore raise that
row's margin in proportion to its dual variable, by a factor called `stiffness`, and the optimal
dual variable still has a closed form.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_MAX_DUAL = 4.0


def optimal_dual(
    margins: np.ndarray, stiffness: np.ndarray | float = 0.0
) -> np.ndarray:
    """Return the negative loss derivative at the margins after adding the singleton terms."""
    return np.clip(2 * (1 - margins) / (1 + 2 * stiffness), 0, _MAX_DUAL)


def loss_at_dual(
    margins: np.ndarray, dual: np.ndarray, stiffness: np.ndarray | float = 0.0
) -> np.ndarray:
    """Return the loss plus the singleton-term penalty if `dual` is optimal, else a lower bound."""
    return dual * (1 - margins) - dual**2 * (0.25 + stiffness / 2)


class SparseRows:
    """A batch of training rows as NumPy arrays.

    Each row has a `class_no`, `fold` and `stiffness`, plus the `slots` (indices) and `values` of
    the terms whose weights are broadcast. If other weights are joined, `offsets` holds their score
    contribution. `faint_scores` and `shifts` come from `WeakTermWeights`, if it is in use.
    """

    def __init__(self, batch: pa.RecordBatch):
        self.classes = batch["class_no"].to_numpy()
        self.folds = batch["fold"].to_numpy()
        self.stiffness = batch["stiffness"].to_numpy()
        self.offsets, self.faint_scores, self.shifts = (
            to_matrix(batch[name]) if name in batch.column_names else None
            for name in ("offsets", "faint_scores", "shifts")
        )
        self._slots = batch["slots"].flatten().to_numpy().astype(np.intp)
        self._values = batch["values"].flatten().to_numpy()
        self._lengths = batch["slots"].value_lengths().to_numpy()
        self._filled = self._lengths > 0
        self._starts = (np.cumsum(self._lengths) - self._lengths)[self._filled]

    def scores(self, point: np.ndarray) -> np.ndarray:
        """Return each row's linear score for a weight vector whose last element is the bias."""
        scores = np.full(len(self.classes), point[-1])
        scores[self._filled] += np.add.reduceat(
            point[self._slots] * self._values, self._starts
        )
        return scores

    def combine(self, coefs: np.ndarray, width: int) -> np.ndarray:
        """Return the sum of the rows weighted by `coefs`: `width` elements, with the bias last."""
        weighted_values = np.repeat(coefs, self._lengths) * self._values
        return np.append(
            np.bincount(self._slots, weighted_values, width - 1), coefs.sum()
        )


@dataclass(frozen=True)
class Problem:
    """A one-versus-rest problem for one class and one penalty.

    Attributes:
        class_weight: the sample weight of the positive rows.
        examples: the number of training rows.
        held_out: the fold excluded from training, if any.
        number: its index among the problems that are solved together.
        step_no: its index among the problems that are active in the current pass.
    """

    class_no: int
    class_size: int
    class_weight: float
    examples: int
    alpha: float
    held_out: int | None = None
    number: int = 0
    step_no: int = 0

    def loss_and_gradient(self, rows: SparseRows, point: np.ndarray) -> np.ndarray:
        """Return the batch's contribution to the mean loss, followed by its gradient."""
        signs, sample_weights = self._signs_and_shares(rows)
        margins = signs * (rows.scores(point) + self._offsets(rows))
        stiffness = rows.stiffness * sample_weights / self.alpha
        dual = optimal_dual(margins, stiffness)
        loss = (sample_weights * loss_at_dual(margins, dual, stiffness)).sum()
        return np.append(loss, rows.combine(-signs * sample_weights * dual, len(point)))

    def pulls(self, rows: SparseRows, point: np.ndarray) -> np.ndarray:
        """Return the dual coefficients: what each row adds to an optimal weight per unit value."""
        signs, sample_weights = self._signs_and_shares(rows)
        margins = signs * (rows.scores(point) + self._offsets(rows))
        scale = sample_weights / self.alpha
        return signs * scale * optimal_dual(margins, rows.stiffness * scale)

    def shifted_losses(
        self, rows: SparseRows, point: np.ndarray, step_sizes: np.ndarray
    ) -> list:
        """Return the batch's contribution to the mean loss for each step size along `shifts`."""
        signs, sample_weights = self._signs_and_shares(rows)
        margins = signs * (rows.scores(point) + self._offsets(rows))
        shifts = signs * rows.shifts[:, self.step_no]
        shifted_margins = (margins + step_size * shifts for step_size in step_sizes)
        return [
            (sample_weights * loss_at_dual(z, optimal_dual(z))).sum()
            for z in shifted_margins
        ]

    def _offsets(self, rows: SparseRows) -> np.ndarray | float:
        offsets = 0.0 if rows.offsets is None else rows.offsets[:, self.step_no]
        return (
            offsets
            if rows.faint_scores is None
            else offsets + rows.faint_scores[:, self.number]
        )

    def _signs_and_shares(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        is_positive = rows.classes == self.class_no
        sample_weights = np.where(is_positive, self.class_weight, 1.0)
        if self.held_out is not None:
            sample_weights[rows.folds == self.held_out] = 0.0
        return np.where(is_positive, 1.0, -1.0), sample_weights / self.examples


def to_matrix(list_array: pa.Array) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a matrix."""
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def to_list_array(vectors: Sequence[np.ndarray]) -> pa.Array:
    """Zip equal-length vectors into an Arrow list column, with one element per vector in a row."""
    matrix = np.column_stack(vectors)
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * len(vectors)
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
