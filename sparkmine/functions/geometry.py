"""Distances, finiteness checks and grid cells as Spark column expressions.

Every distance is ``sqrt(dx*dx + dy*dy)`` (or the sum of squared differences
taken in element order for vectors) so that results agree bit for bit with a
plain double-precision implementation; ``hypot`` or squared comparisons can
round differently right at the threshold.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Side of a grid cell is D / (2 * sqrt(2)): a cell's diagonal is D / 2, so any
# two points in a 3x3 block of cells lie within D of each other.
CELL_SIDE_DIVISOR = 2 * math.sqrt(2)

# Offsets of the 3x3 and 7x7 blocks of cells around a cell.
NEAR_RADIUS = 1
FAR_RADIUS = 3


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c: str | Column) -> Column:
    """True for non-null values that are neither NaN nor infinite."""
    c = col_(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def planar_distance(x1, y1, x2, y2) -> Column:
    dx = col_(x1) - col_(x2)
    dy = col_(y1) - col_(y2)
    return F.sqrt(dx * dx + dy * dy)


def vector_distance(a, b) -> Column:
    """Euclidean distance of two equal-length double arrays, summed in element order."""
    squares = F.zip_with(col_(a), col_(b), lambda p, q: (p - q) * (p - q))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda acc, v: acc + v))


def cell_side(dist_threshold) -> Column:
    """Cell side for a distance threshold, computed before any division by it."""
    return col_(dist_threshold) / F.lit(CELL_SIDE_DIVISOR)


def cell_index(coord, side) -> Column:
    """Grid index of a coordinate: floor, so -0.5 lies in cell -1."""
    return F.floor(col_(coord) / col_(side))


def block_offsets(radius: int) -> Column:
    """Array of (di, dj) structs covering the (2r+1) x (2r+1) block of cells."""
    return F.array(*[
        F.struct(F.lit(di).alias("di"), F.lit(dj).alias("dj"))
        for di in range(-radius, radius + 1)
        for dj in range(-radius, radius + 1)
    ])
