"""Training state of the linear model, partitioned by term into slices that fit in any one process.

Features are centred and scaled, which greatly reduces the number of passes. Rows remain sparse
because the centring is absorbed into the bias.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from lyricmill.models.huber_loss import to_list_array, to_matrix
from lyricmill.models.quasi_newton import NUM_SLOTS, dot

# Estimate of the loss's mean second derivative near the optimum. Affects only convergence speed.
_TYPICAL_CURVATURE = 0.1


class Step(NamedTuple):
    """The parameters of one optimization problem for a single pass.

    Attributes:
        number: the problem's index within the slices.
        mixture, slot: see `VectorFreeLbfgs`.
        bias_slope: derivative of the loss with respect to the bias, once the pass has computed it.
    """

    number: int
    alpha: float
    mixture: np.ndarray
    slot: int
    bias_slope: float = 0.0


@dataclass
class WeightSlice:
    """A subset of the features, with the corresponding entries of every problem's stored vectors.

    Attributes:
        mean, variance: per-feature statistics over the training rows.
        vectors: indexed by problem, stored vector and feature.
        penalised: regularization mask, 1 for a term and 0 for the bias.
    """

    mean: np.ndarray
    variance: np.ndarray
    vectors: np.ndarray
    penalised: np.ndarray | float = 1.0

    @classmethod
    def from_batch(cls, batch: pa.RecordBatch) -> WeightSlice:
        """Build a slice from a batch of (mean, variance, vectors) rows, one per term."""
        vectors = (
            to_matrix(batch["vectors"])
            .T.copy()
            .reshape(-1, 2 * NUM_SLOTS, batch.num_rows)
        )
        return cls(batch["mean"].to_numpy(), batch["variance"].to_numpy(), vectors)

    def stored_vectors(self) -> pa.Array:
        """Serialize the stored vectors to the `vectors` column read by `from_batch`."""
        return to_list_array(self.vectors.reshape(-1, len(self.mean)))

    def trial(self, step: Step) -> np.ndarray:
        """Compute the weights at the step's trial point."""
        nonzero_indices = np.flatnonzero(step.mixture)
        return sum(
            step.mixture[i] * self.vectors[step.number, i] for i in nonzero_indices
        )

    def record(self, step: Step, loss_gradient: np.ndarray) -> None:
        """Store the trial point and the objective's preconditioned gradient at that point."""
        point = self.trial(step)
        gradient = (
            loss_gradient
            + step.alpha * self.penalised * point
            - self.mean * step.bias_slope
        )
        self.vectors[step.number, step.slot] = point
        self.vectors[step.number, NUM_SLOTS + step.slot] = gradient / self._curvature(
            step
        )

    def measure(self, step: Step) -> np.ndarray:
        """Compute this slice's partial sums of the values the solver needs for a recorded step.

        The result contains the squared norms of the weights and the gradient, followed by the dot
        products of the point, the gradient and the means with each stored vector.
        """
        vectors = self.vectors[step.number]
        curvature = self._curvature(step)
        point = vectors[step.slot]
        gradient = vectors[NUM_SLOTS + step.slot] * curvature
        uncentred_grad = gradient + self.mean * step.bias_slope
        dot_products = np.einsum(
            "af,bf->ab", [point * curvature, gradient, self.mean], vectors
        )
        return np.append(
            [dot(self.penalised * point, point), dot(uncentred_grad, uncentred_grad)],
            dot_products,
        )

    def _curvature(self, step: Step) -> np.ndarray:
        return step.alpha * self.penalised + _TYPICAL_CURVATURE * self.variance
