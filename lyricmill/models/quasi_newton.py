"""The L-BFGS update rule (Liu and Nocedal, 1989), decoupled from objective evaluation.

The caller evaluates the objective, so the trial points of many problems can share one Spark job.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

_HISTORY_SIZE = 8
_SUFFICIENT_DECREASE = 1e-4

# One slot for each endpoint of the steps in the history, plus one for the trial point.
NUM_SLOTS = _HISTORY_SIZE + 2


def dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute an inner product without BLAS, whose threads would compete with Spark's."""
    return float(np.einsum("i,i", left, right))


class LbfgsOptimizer:
    """Proposes a `trial` point and updates from the objective's value and gradient there.

    Args:
        precondition: multiplies a vector by an estimate of the inverse Hessian.
        inner_product: computes the inner product of two vectors.

    Attributes:
        point, value, gradient: the best point so far, and the objective's value and gradient there.
    """

    def __init__(
        self,
        start: np.ndarray,
        precondition: Callable[[np.ndarray], np.ndarray],
        inner_product: Callable[[np.ndarray, np.ndarray], float] = dot,
    ):
        self._dot = inner_product
        self.point = self.trial = start
        self.value = np.inf
        self.gradient: np.ndarray | None = None
        self._precondition = precondition
        self._history: deque[tuple[np.ndarray, np.ndarray, float]] = deque(
            maxlen=_HISTORY_SIZE
        )

    def observe(self, value: float, gradient: np.ndarray) -> None:
        """Accept the trial point and propose the next, or backtrack if the Armijo test fails."""
        if self.gradient is not None:
            step = self.trial - self.point
            grad_diff = gradient - self.gradient
            slope = self._dot(self.gradient, step)
            if value > self.value + _SUFFICIENT_DECREASE * slope:
                step_size = -slope / (2 * (value - self.value - slope))
                self.trial = self.point + min(max(step_size, 0.1), 0.5) * step
                return
            if (curvature := self._dot(step, grad_diff)) > 0:
                self._history.append((step, grad_diff, curvature))
        self.point, self.value, self.gradient = self.trial, value, gradient
        self.trial = self.point - self._inverse_hessian_times(gradient)

    def _inverse_hessian_times(self, vector: np.ndarray) -> np.ndarray:
        alphas = []
        for step, grad_diff, curvature in reversed(self._history):
            alphas.append(self._dot(step, vector) / curvature)
            vector = vector - alphas[-1] * grad_diff
        vector = self._precondition(vector)
        if self._history:
            _, grad_diff, curvature = self._history[-1]
            vector *= curvature / self._dot(grad_diff, self._precondition(grad_diff))
        for step, grad_diff, curvature in self._history:
            vector += (alphas.pop() - self._dot(grad_diff, vector) / curvature) * step
        return vector


class VectorFreeLbfgs:
    """Vector-free L-BFGS for vectors distributed across a cluster (Chen et al. 2014).

    The caller stores `2 * NUM_SLOTS` vectors: one point per slot, followed by each slot's
    preconditioned gradient. Every trial point is a linear combination (`mixture`) of those, so this
    class needs only their inner products. Optimization starts from the point in the given slot.

    Attributes:
        slot: where the caller must store the trial point and its gradient.
    """

    def __init__(self, slot: int = 0) -> None:
        self.slot = slot
        self._products = np.zeros((2 * NUM_SLOTS, 2 * NUM_SLOTS))
        self._units = np.eye(2 * NUM_SLOTS)
        self._descent = LbfgsOptimizer(
            self._units[slot], np.copy, lambda a, b: a @ self._products @ b
        )

    @property
    def mixture(self) -> np.ndarray:
        """The coefficient of each stored vector in the next trial point."""
        return self._descent.trial

    def observe(self, value: float, inner_products: np.ndarray) -> None:
        """Update the optimizer from the trial point, which has been stored in `slot`.

        Args:
            inner_products: the products of the trial point, and of its preconditioned gradient,
                with all stored vectors, in the metric that the preconditioner inverts.
        """
        indices = [self.slot, NUM_SLOTS + self.slot]
        self._products[indices], self._products[:, indices] = (
            inner_products,
            inner_products.T,
        )
        trial, gradient = self._units[indices]
        self._descent.trial = trial
        self._descent.observe(value, gradient)
        if self._descent.point is trial:
            self.slot = (self.slot + 1) % NUM_SLOTS
