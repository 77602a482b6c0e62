"""Smoothing of drifting values that are measured with errors, with numpy."""

import numpy as np

STEPS = 200
CLOSE_ENOUGH = 1e-10


def _moved(values: np.ndarray, by: int, edge: float) -> np.ndarray:
    """Each row of ``values`` moved to the right (left if negative), ``edge`` coming in."""
    fill = np.full((len(values), min(abs(by), values.shape[1])), edge)
    return np.hstack([fill, values[:, :-by]]) if by > 0 else np.hstack([values[:, -by:], fill])


def solve_tridiagonal(lower: np.ndarray, middle: np.ndarray, upper: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solve one tridiagonal system for each row, by cyclic reduction: every step makes
    each unknown depend on ones twice as far away, until none is left."""
    step = 1
    while step < right.shape[1]:
        back = -lower / _moved(middle, step, 1.0)
        ahead = -upper / _moved(middle, -step, 1.0)
        right = right + back * _moved(right, step, 0.0) + ahead * _moved(right, -step, 0.0)
        middle = middle + back * _moved(upper, step, 0.0) + ahead * _moved(lower, -step, 0.0)
        lower, upper = back * _moved(lower, step, 0.0), ahead * _moved(upper, -step, 0.0)
        step *= 2
    return right / middle


def smooth(measured: np.ndarray, hours: np.ndarray, noise: float, drift: float) -> np.ndarray:
    """The values x that make the sum of 2 * (sqrt(1 + ((x - measured) / noise)^2) - 1)
    and of (step of x)^2 / (drift^2 * hours of the step) least, for each row.

    Small errors count by their square, large ones only by their size, so that a single
    bad value pulls no harder than a slightly wrong one. ``hours`` are those between
    neighbouring values.
    """
    pull = 2 / (drift**2 * hours)
    none = np.zeros(1)
    to_before, to_after = np.append(none, pull), np.append(pull, none)

    def loss(x: np.ndarray) -> np.ndarray:
        square = ((x - measured) / noise) ** 2
        return (2 * square / (np.sqrt(1 + square) + 1)).sum(axis=1) + (pull * np.diff(x, axis=1) ** 2).sum(axis=1) / 2

    x = measured.astype(float)
    lower, upper = np.tile(-to_before, (len(x), 1)), np.tile(-to_after, (len(x), 1))
    for _ in range(STEPS):
        stretch = np.sqrt(1 + ((x - measured) / noise) ** 2)
        steps = np.diff(x, axis=1) * pull
        edge = np.zeros((len(x), 1))
        slope = 2 * (x - measured) / (noise**2 * stretch) + np.hstack([edge, steps]) - np.hstack([steps, edge])

        def step(weight: np.ndarray) -> np.ndarray:
            return solve_tridiagonal(lower, weight + to_before + to_after, upper, -slope)

        # Newton's step is fast, but can overshoot. Then the step to the lowest point of
        # a parabola that lies above the sum is taken, which always leads down.
        best = step(2 / (noise**2 * stretch**3))
        overshot = ~(loss(x + best) <= loss(x))
        if overshot.any():
            best = np.where(overshot[:, None], step(2 / (noise**2 * stretch)), best)
        x = x + best
        if np.abs(best).max(initial=0) < CLOSE_ENOUGH:
            break
    return x
