"""Geometry on a spherical Earth.

Locations are Earth-centred Cartesian points (x, y, z) in metres, so the poles and the antimeridian need no
special handling. Proximity checks use chord length, which increases monotonically with great-circle distance.
"""

import math
from collections.abc import Iterable

EARTH_RADIUS_M = 6_371_000
AXES = ("x", "y", "z")


def is_on_globe(latitude: str = "latitude", longitude: str = "longitude") -> str:
    """Build a predicate that checks latitude and longitude are in range. NaN is out of range."""
    return f"(abs({latitude}) <= 90 AND abs({longitude}) <= 180)"


def to_cartesian(latitude: str = "latitude", longitude: str = "longitude") -> list[str]:
    """Convert latitude and longitude to the Cartesian columns x, y and z."""
    parallel_radius = f"{EARTH_RADIUS_M} * cos(radians({latitude}))"
    return [
        f"{parallel_radius} * cos(radians({longitude})) AS x",
        f"{parallel_radius} * sin(radians({longitude})) AS y",
        f"{EARTH_RADIUS_M} * sin(radians({latitude})) AS z",
    ]


def squared_chord(offsets: Iterable[str]) -> str:
    """Compute the squared Euclidean distance from the offsets along the three axes."""
    return "(" + " + ".join(f"({offset}) * ({offset})" for offset in offsets) + ")"


def chord_to_arc_metres(squared_length: str) -> str:
    """Convert a squared chord length to a great-circle distance, rounded to the nearest metre."""
    diameter = 2 * EARTH_RADIUS_M
    return (
        f"floor({diameter} * asin(least(sqrt({squared_length}) / {diameter}, 1)) + 0.5)"
    )


def squared_chord_limit(radius_m: int) -> float:
    """Return the exclusive upper bound on squared chord length for distances that round to at most `radius_m`."""
    diameter = 2 * EARTH_RADIUS_M
    return (diameter * math.sin((radius_m + 0.5) / diameter)) ** 2


def grid_cell(cell_size_m: float) -> str:
    """Compute the index of the cubic grid cell that contains the point (x, y, z)."""
    return "array(" + ", ".join(f"floor({axis} / {cell_size_m})" for axis in AXES) + ")"
