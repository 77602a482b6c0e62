"""Circular orbits fitted to a few fixes, with numpy."""

import numpy as np

PERIODS = (5000.0, 7000.0)
# The Earth's turn against the stars, in radians a second.
EARTH_TURN = 7.2921159e-5


def residuals(seconds: np.ndarray, values: np.ndarray, periods: np.ndarray) -> np.ndarray:
    """Root mean square left of ``values`` (fixes, coordinates) after the best sine
    wave of each period."""
    angles = 2 * np.pi * seconds / periods[:, None]
    first, second = np.sin(angles), np.cos(angles)
    # Two directions at right angles span the same waves as sine and cosine.
    first /= np.maximum(np.linalg.norm(first, axis=1, keepdims=True), 1e-12)
    second -= (first * second).sum(axis=1, keepdims=True) * first
    length = np.linalg.norm(second, axis=1, keepdims=True)
    second = np.where(length > 1e-9, second / np.maximum(length, 1e-9), 0)
    left = 0.0
    for column in values.T:
        rest = column - (first @ column)[:, None] * first
        rest -= (second * rest).sum(axis=1, keepdims=True) * second
        left = left + (rest**2).sum(axis=1)
    return np.sqrt(left / len(seconds))


def best_period(seconds: np.ndarray, values: np.ndarray, step: float = 1.0, near: float = 0.01, finest: float = 0.05) -> float:
    """The period whose wave fits best. All within ``near`` of the best on a grid
    of ``step`` seconds are looked at again on one of ``finest``."""
    seconds = seconds - (seconds.min() + seconds.max()) / 2
    grid = np.arange(PERIODS[0], PERIODS[1] + step / 2, step)
    misfit = residuals(seconds, values, grid)
    around = np.arange(-step / 2, step / 2 + finest / 2, finest)
    best = (np.inf, grid[0])
    close = grid[misfit <= misfit.min() + near]
    for at in range(0, len(close), 100):
        fine = np.clip((close[at : at + 100, None] + around).ravel(), *PERIODS)
        misfit = residuals(seconds, values, fine)
        best = min(best, (float(misfit.min()), float(fine[misfit.argmin()])))
    return best[1]


def directions(seconds: np.ndarray, latitude: np.ndarray, longitude: np.ndarray) -> np.ndarray:
    """Unit vectors, in a frame that does not turn with the Earth, of places in degrees."""
    up, along = np.radians(latitude), np.radians(longitude) + EARTH_TURN * seconds
    return np.stack([np.cos(up) * np.cos(along), np.cos(up) * np.sin(along), np.sin(up)], axis=1)


def forecast(
    seconds: np.ndarray, latitude: np.ndarray, longitude: np.ndarray, wanted: np.ndarray, turns: int = 4
) -> tuple[np.ndarray, np.ndarray]:
    """Latitude and longitude at the ``wanted`` seconds, from fixes at ``seconds``.

    After each fit, fixes much farther off than half of them are left out of the
    next one, as long as half of all remain.
    """
    origin = seconds.max()
    seconds, wanted = seconds - origin, wanted - origin
    places = directions(seconds, latitude, longitude)
    kept = np.ones(len(seconds), dtype=bool)
    for _ in range(turns):
        period = best_period(seconds[kept], places[kept], finest=0.01)

        def waves(at: np.ndarray) -> np.ndarray:
            return np.stack([np.sin(2 * np.pi * at / period), np.cos(2 * np.pi * at / period)], axis=1)

        orbit = np.linalg.lstsq(waves(seconds[kept]), places[kept], rcond=None)[0]
        off = np.linalg.norm(waves(seconds) @ orbit - places, axis=1)
        good = off <= max(5 * np.median(off), 1e-4)
        if (good == kept).all():
            break
        kept = good
    x, y, z = (waves(wanted) @ orbit).T
    east = np.degrees(np.arctan2(y, x) - EARTH_TURN * wanted)
    return np.degrees(np.arctan2(z, np.hypot(x, y))), (east + 180) % 360 - 180
