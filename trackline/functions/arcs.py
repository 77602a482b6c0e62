"""Places on the globe and the arcs between them, with numpy."""

import numpy as np

from trackline.functions.geo import EARTH_RADIUS_KM


def unit_vectors(latitude: np.ndarray, longitude: np.ndarray) -> np.ndarray:
    up, east = np.radians(latitude), np.radians(longitude)
    return np.stack([np.cos(up) * np.cos(east), np.cos(up) * np.sin(east), np.sin(up)], axis=-1)


def km_between(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Great-circle distance of unit vectors."""
    chord = np.linalg.norm(a - b, axis=-1)
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(chord / 2, 1))


def km_from_arc(places: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Distance of each place from the nearest point of the shorter great-circle arc
    from ``start`` to ``end``; these are one arc for all places or one for each."""
    to_ends = np.minimum(km_between(places, start), km_between(places, end))
    pole = np.cross(start, end)
    length = np.linalg.norm(pole, axis=-1, keepdims=True)
    pole = pole / np.where(length > 0, length, 1)
    # Beside the arc means ahead of its start and behind its end.
    ahead = (places * np.cross(pole, start)).sum(axis=-1) >= 0
    behind = (places * np.cross(end, pole)).sum(axis=-1) >= 0
    across = EARTH_RADIUS_KM * np.arcsin(np.minimum(np.abs((places * pole).sum(axis=-1)), 1))
    return np.where(ahead & behind & (length[..., 0] > 0), across, to_ends)


def needed_places(places: np.ndarray, max_km: float) -> list[int]:
    """The places, by number, that draw a line through all of them within ``max_km``.

    The first and last always stay. Every other place is within ``max_km`` of the arc
    between the needed ones around it, and no single needed place could go as well.
    """
    n = len(places)
    # Places that cannot go even alone cut the track into short parts.
    fixed = np.ones(n, dtype=bool)
    fixed[1:-1] = km_from_arc(places[1:-1], places[:-2], places[2:]) > max_km
    line = np.flatnonzero(fixed).tolist()
    # Split each part at the place farthest off, until all are near enough.
    needed, parts = set(line), list(zip(line, line[1:]))
    while parts:
        first, last = parts.pop()
        if last - first < 2:
            continue
        off = km_from_arc(places[first + 1 : last], places[first], places[last])
        if off.max() > max_km:
            middle = first + 1 + int(off.argmax())
            needed.add(middle)
            parts += [(first, middle), (middle, last)]
    # An early split may have become needless through later ones.
    line, settled = sorted(needed), False
    while not settled:
        settled, at = True, 1
        while at < len(line) - 1:
            before, after = line[at - 1], line[at + 1]
            alone = after - before == 2
            if not (alone and fixed[line[at]]) and (
                km_from_arc(places[before + 1 : after], places[before], places[after]).max() <= max_km
            ):
                del line[at]
                settled = False
            else:
                at += 1
    return line
