"""Balanced fold assignment for the few patients with the most rows, based on their share of each class."""

import logging

import numpy as np

logger = logging.getLogger(__name__)

# Maximum relative deviation of a fold from its target share of a class.
TOLERANCE = 0.1
_MAX_PERTURBATIONS = 200
_MIN_IMPROVEMENT = 1e-5


def fold_loads(shares: np.ndarray, folds: np.ndarray, n_folds: int) -> np.ndarray:
    """Return each fold's share of both classes."""
    return np.column_stack(
        [np.bincount(folds, class_shares, n_folds) for class_shares in shares.T]
    )


def assign_folds_greedily(shares: np.ndarray, n_folds: int) -> np.ndarray:
    """Assign each patient in turn to the fold where it adds the least imbalance, breaking ties by fewest patients."""
    loads = np.zeros((n_folds, 2))
    fold_sizes = np.zeros(n_folds)
    folds = []
    for share in shares:
        folds.append(fold := np.lexsort((fold_sizes, loads @ share))[0])
        loads[fold] += share
        fold_sizes[fold] += 1
    return np.array(folds, int)


def rebalance_folds(
    shares: np.ndarray, folds: np.ndarray, fixed_loads: np.ndarray, seed: int
) -> np.ndarray:
    """Rebalance folds by local search, retrying from random perturbations while any fold is out of tolerance."""
    rng = np.random.default_rng(seed)
    n_folds = len(fixed_loads)

    def tolerance_violation(assignment: np.ndarray) -> float:
        return np.maximum(
            np.abs(_deviations(shares, assignment, fixed_loads)) - TOLERANCE, 0
        ).sum()

    best = _descend(shares, folds, fixed_loads)
    is_infeasible = len(shares) < n_folds or shares.max() * n_folds > 1 + TOLERANCE
    for _ in range(0 if is_infeasible else _MAX_PERTURBATIONS):
        if not tolerance_violation(best):
            return best
        perturbed = best.copy()
        sample_idx = rng.permutation(len(best))[: rng.integers(2, 8 * n_folds)]
        perturbed[sample_idx] = np.roll(perturbed[sample_idx], 1)
        best = min(
            _descend(shares, perturbed, fixed_loads), best, key=tolerance_violation
        )
    if tolerance_violation(best):
        logger.warning(
            "some patients hold so many rows that a fold is over %.0f%% off its share",
            100 * TOLERANCE,
        )
    return best


def _deviations(
    shares: np.ndarray, folds: np.ndarray, fixed_loads: np.ndarray
) -> np.ndarray:
    loads = fixed_loads + fold_loads(shares, folds, len(fixed_loads))
    return (loads - loads.mean(axis=0)) * len(loads)


def _imbalance_cost(deviations: np.ndarray) -> np.ndarray:
    """Return the squared deviation plus a large penalty for exceeding the tolerance, summed over both classes."""
    costs = deviations**2 + 100 * np.maximum(np.abs(deviations) - TOLERANCE, 0)
    return costs[..., 0] + costs[..., 1]


def _descend(
    shares: np.ndarray, folds: np.ndarray, fixed_loads: np.ndarray
) -> np.ndarray:
    """Apply the best swap until convergence. A zero-weight dummy patient per fold lets a move count as a swap."""
    n_folds = len(fixed_loads)
    padded_shares = np.vstack([shares, np.zeros((n_folds, 2))]) * n_folds
    while True:
        deviations = _deviations(shares, folds, fixed_loads)
        assignment = np.append(folds, range(n_folds))
        unique_idx = np.unique(
            np.column_stack([assignment, padded_shares]), axis=0, return_index=True
        )[1]
        current_deviations = deviations[assignment[unique_idx]]
        deltas = padded_shares[unique_idx] - padded_shares[unique_idx, None]
        cost_reduction = _imbalance_cost(current_deviations)[:, None] - _imbalance_cost(
            current_deviations[:, None] + deltas
        )
        in_singleton_fold = (
            np.bincount(folds, minlength=n_folds)[assignment[unique_idx]] == 1
        )
        cost_reduction[np.ix_(in_singleton_fold, unique_idx >= len(folds))] = -np.inf
        gains = np.where(
            assignment[unique_idx, None] != assignment[unique_idx],
            cost_reduction + cost_reduction.T,
            0,
        )
        if gains.max() < _MIN_IMPROVEMENT:
            return folds
        best_pair = unique_idx[list(np.unravel_index(gains.argmax(), gains.shape))]
        assignment[best_pair] = assignment[best_pair[::-1]]
        folds = assignment[:-n_folds]
