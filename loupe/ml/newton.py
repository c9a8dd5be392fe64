"""Newton's method for fitting many regularised linear classifiers at once.

Each pass over the data aggregates the loss, gradient and Hessian of every fit that has not converged. A full
grid search takes about ten passes, whereas a quasi-Newton solver needs about a hundred per fit.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import product

import numpy as np

from loupe.errors import ModelError
from loupe.ml.blocks import MatrixBlocks
from loupe.ml.training import View

_MAX_PASSES = 200
_NEGLIGIBLE_CURVATURE = 1e-9
# Small enough that a chunk of a wide design matrix stays in the CPU cache while all fits that share it read it.
_ROWS_PER_CHUNK = 1024


@dataclass
class OptimizationProblem:
    """Minimise ``c * sum(softplus(s * (margin - y * f)) / s) + w' penalty w / 2``, for ``f = x w + b``.

    With margin 0 and sharpness ``s`` 1 this is logistic regression. With margin 1 the loss approaches the
    hinge loss as ``s`` grows. ``weights`` holds the solution; its last element is the unpenalised intercept ``b``.
    """

    design: View
    penalty: np.ndarray
    c: float
    margin: float = 0.0
    sharpness: float = 1.0
    weights: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.penalty = np.pad(self.penalty, (0, 1))
        self.weights = np.zeros(len(self.penalty))


def minimize(
    blocks: MatrixBlocks,
    problems: Sequence[OptimizationProblem],
    tolerance: float = 1e-8,
) -> None:
    """Update each problem's ``weights`` until its objective is within a relative ``tolerance`` of the minimum."""
    searches = [_LineSearch(problem) for problem in problems]
    for _ in range(_MAX_PASSES):
        totals = _sum_losses(blocks, searches)
        searches = [
            search
            for search, total in zip(searches, totals)
            if not search.advance(total, tolerance)
        ]
        if not searches:
            return
    raise ModelError(f"The fit did not converge in {_MAX_PASSES} passes.")


class _LineSearch:
    """Backtracking line search state for one problem: the best objective so far and the next trial step."""

    def __init__(self, problem: OptimizationProblem):
        self.problem = problem
        self.objective = np.inf
        self.step = np.zeros_like(problem.weights)

    def advance(self, total: np.ndarray, tolerance: float) -> bool:
        """Accept or shrink the trial step, given its summed loss and derivatives. Return True on convergence."""
        problem = self.problem
        num_weights = len(self.step)
        trial_weights = problem.weights + self.step
        total = problem.c * total
        objective = total[0] + trial_weights @ problem.penalty @ trial_weights / 2
        if objective > self.objective:
            self.step /= 4
            return False
        gradient = total[1 : num_weights + 1] + problem.penalty @ trial_weights
        hessian = (
            total[num_weights + 1 :].reshape(num_weights, num_weights) + problem.penalty
        )
        hessian += np.eye(num_weights) * 1e-12 * np.trace(hessian)
        problem.weights, self.objective, self.step = (
            trial_weights,
            objective,
            -np.linalg.solve(hessian, gradient),
        )
        if -gradient @ self.step / 2 > tolerance * max(objective, 1):
            return False
        problem.weights = trial_weights + self.step
        return True


def _sum_losses(
    blocks: MatrixBlocks, searches: Sequence[_LineSearch]
) -> list[np.ndarray]:
    trials = [
        (
            s.problem.design,
            s.problem.weights + s.step,
            s.problem.margin,
            s.problem.sharpness,
        )
        for s in searches
    ]
    end_offsets = np.cumsum([1 + len(s.step) + len(s.step) ** 2 for s in searches])

    def compute_block_losses(block: np.ndarray) -> np.ndarray:
        totals = np.zeros(end_offsets[-1])
        accumulators = np.split(totals, end_offsets[:-1])
        for design, start in product(
            {trial[0] for trial in trials}, range(0, len(block), _ROWS_PER_CHUNK)
        ):
            x, y = design(block[start : start + _ROWS_PER_CHUNK])
            x = np.column_stack([x, np.ones(len(x))])
            for acc, trial in zip(accumulators, trials):
                if trial[0] is design:
                    acc += _loss_and_derivatives(x, y, *trial[1:])
        return totals

    return np.split(
        blocks.sum(compute_block_losses, [end_offsets[-1]]), end_offsets[:-1]
    )


def _loss_and_derivatives(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray, margin: float, sharpness: float
) -> np.ndarray:
    sign = 2 * y - 1
    margin_violation = sharpness * (margin - sign * (x @ weights))
    softplus = np.maximum(margin_violation, 0) + np.log1p(
        np.exp(-np.abs(margin_violation))
    )
    sigmoid = np.exp(margin_violation - softplus)
    curvature = sharpness * sigmoid * (1 - sigmoid)
    has_curvature = curvature > _NEGLIGIBLE_CURVATURE
    weighted_x = x.compress(has_curvature, axis=0)
    weighted_x *= np.sqrt(curvature[has_curvature, None])
    return np.concatenate(
        [
            [softplus.sum() / sharpness],
            -(sigmoid * sign) @ x,
            (weighted_x.T @ weighted_x).ravel(),
        ]
    )
