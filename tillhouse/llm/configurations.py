"""The configuration linear program (LP) for bin packing, solved by column generation (Gilmore and Gomory, 1961).

A configuration is a combination of item sizes that fits in one sequence. The size of the LP depends only on the
number of distinct sizes, not on the number of items.
"""

from __future__ import annotations

import numpy as np

# Stop when the sequence count is provably within this relative gap, or within one sequence, of the optimum.
# Every iterate is feasible, so the solver can also stop early when convergence is slow.
_TOLERANCE = 2e-4
_MAX_PRICING_ROUNDS = 50
_EPSILON = 1e-7


def solve_configuration_lp(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> list[tuple[list[int], float]]:
    """Return configurations (lists of indices into `sizes`) with fractional usage counts that satisfy all `demands`.

    Uses the revised simplex method. Each pricing round generates one candidate per size from a single knapsack
    table, and all candidates that improve the objective enough enter the basis before the table is recomputed.
    """
    n = len(sizes)
    # Perturb the demands to avoid degeneracy: ties in the ratio test would stall the simplex method.
    perturbed = demands + np.random.default_rng(0).random(n) * 1e-3
    basis = [[index] for index in range(n)]
    basis_inverse = np.eye(n)
    solution = np.zeros(n)
    for exhausted, configuration, count in _greedy_initial_basis(
        sizes, perturbed, capacity
    ):
        _pivot(basis_inverse, basis_inverse[:, configuration].sum(axis=1), exhausted)
        basis[exhausted], solution[exhausted] = configuration, count
    lower_bound = sizes @ demands / capacity
    for _ in range(_MAX_PRICING_ROUNDS):
        if solution.sum() - lower_bound <= max(1.0, _TOLERANCE * lower_bound):
            break
        # Append a zero dual value for the padding index.
        duals = np.append(basis_inverse.sum(axis=0), 0.0)
        candidates = _price_configurations(sizes, duals[:n], capacity)
        best_value = duals[candidates].sum(axis=1).max()
        lower_bound = max(lower_bound, solution.sum() / best_value)
        for _ in candidates:
            values = duals[candidates].sum(axis=1)
            if values.max() - 1 <= max((best_value - 1) / 4, _EPSILON):
                break
            entering = candidates[values.argmax()]
            entering = entering[entering < n]
            direction = basis_inverse[:, entering].sum(axis=1)
            ratios = np.divide(
                solution, direction, out=np.full(n, np.inf), where=direction > _EPSILON
            )
            leaving = int(ratios.argmin())
            _pivot(basis_inverse, direction, leaving)
            duals[:n] -= (values.max() - 1) * basis_inverse[leaving]
            solution = np.maximum(solution - ratios[leaving] * direction, 0.0)
            basis[leaving], solution[leaving] = (
                sorted(entering.tolist()),
                ratios[leaving],
            )
    return list(zip(basis, solution.tolist()))


def _pivot(basis_inverse: np.ndarray, direction: np.ndarray, leaving: int) -> None:
    """Update the basis inverse in place for a configuration that enters at index `leaving`."""
    pivot_row = basis_inverse[leaving] / direction[leaving]
    nonzero_rows = np.flatnonzero(np.abs(direction) > _EPSILON**2)
    basis_inverse[nonzero_rows] -= np.outer(direction[nonzero_rows], pivot_row)
    basis_inverse[leaving] = pivot_row


def _greedy_initial_basis(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> Iterator[tuple[int, list[int], float]]:
    """Pack largest first, using each configuration until a size is exhausted. Yield (size index, configuration, count)."""
    active_indices = np.argsort(-sizes).tolist()
    unmet_demands = demands.copy()
    while active_indices:
        configuration, remaining_capacity = [], capacity
        for index, size in zip(active_indices, sizes[active_indices].tolist()):
            configuration += [index] * (remaining_capacity // size)
            remaining_capacity %= size
        indices, counts = np.unique(configuration, return_counts=True)
        max_repeats = unmet_demands[indices] / counts
        unmet_demands[indices] = np.maximum(
            unmet_demands[indices] - max_repeats.min() * counts, 0.0
        )
        exhausted = int(indices[max_repeats.argmin()])
        active_indices.remove(exhausted)
        yield exhausted, configuration, max_repeats.min()


def _price_configurations(
    sizes: np.ndarray, duals: np.ndarray, capacity: int
) -> np.ndarray:
    """Return one row per size with the highest-value configuration containing it, padded with the index `len(sizes)`."""
    n = len(sizes)
    best_values = np.zeros(capacity + 1)
    last_added = np.full(capacity + 1, n)
    for index in np.argsort(sizes):
        size, dual = sizes[index], duals[index]
        if dual <= best_values[size]:
            continue
        for start in range(size, capacity + 1, size):
            end = min(start + size, capacity + 1)
            candidate_values = best_values[start - size : end - size] + dual
            last_added[start:end][candidate_values > best_values[start:end]] = index
            np.maximum(
                best_values[start:end], candidate_values, out=best_values[start:end]
            )
    columns = [np.arange(n)]
    remaining_capacity = capacity - sizes
    padded_sizes = np.append(sizes, 0)
    while (columns[-1] < n).any():
        columns.append(last_added[remaining_capacity])
        remaining_capacity = remaining_capacity - padded_sizes[columns[-1]]
    return np.stack(columns, axis=1)
