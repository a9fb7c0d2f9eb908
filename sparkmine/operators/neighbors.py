"""Exact neighbour counts and distance pairs within a threshold D.

A bare distance predicate makes Spark plan a nested-loop join over all pairs.
Instead, points are bucketed on the grid of side D / (2 * sqrt(2)) and only
cells of each other's 7x7 block are joined, on equality of cell indices.

Counting goes further. Each non-empty cell keeps its bounding box, and every
pair of nearby cells is decided from the boxes: if the farthest corners are
within D, all of the target cell counts without looking at a point; if the
nearest edges are beyond D, none does. Distances are computed with the same
monotone double operations as the point test, so these decisions agree exactly
with testing every pair. A pair of cells straddling the circle is split into
the pairs of its child cells (halving the side) and decided again, as in
dual-tree range counting (Gray and Moore, 2001), until it is small enough to
test point by point; points with equal coordinates are tested once, with a
weight. Dense clusters thus cost work near the circle's edge rather than the
square of their size. For outlier queries the probing side is limited to cells whose
guaranteed count is still at most M, which leaves at most M probing points per
cell; the other side of the join is never pruned.

Grid indices lose precision on coordinates far from the origin (``|x| / side``
near 2**52), so points beyond 2**46 cells on either axis are joined on strips of
each axis instead: 64 cells wide where that axis is ordinary, 2**30 cells beyond
2**46, and the value itself beyond 2**60, where distinct doubles are already more
than D apart. Only points that far out take part, ordinary ones never do.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmine.functions.geometry import FAR_RADIUS, block_offsets, cell_side, planar_distance
from sparkmine.plans.output import write_table
from sparkmine.session import checkpoint_root

FINE_LIMIT = 2.0**46
EXACT_LIMIT = 2.0**60
COARSE_FACTOR = 2.0**30
STRIP = 64.0
# More than D in cells (2.83), with room for the rounding of a scaled coordinate.
STRIP_REACH = 16.0
# A straddling pair of cells whose coordinate counts multiply to more than this
# is split into child cells rather than tested point by point, down to cells
# of side / 2**MAX_LEVEL.
REFINE_ABOVE = 1 << 16
MAX_LEVEL = 8
# Coordinates of a cell that are tested in one array.
PIECE = 128
CELL = ["cell_i", "cell_j"]


def coordinate_weights(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct coordinates per group with ``w``, the number of points there."""
    return points.groupBy(*keys, "x", "y").agg(F.count(F.lit(1)).alias("w"))


def on_grid(df: DataFrame, d: str | Column) -> DataFrame:
    """Add scaled coordinates, the grid cell for threshold ``d`` and whether the grid is precise there."""
    side = cell_side(d)
    qx = F.col("x") / side
    qy = F.col("y") / side
    return df.withColumns({
        "qx": qx,
        "qy": qy,
        "regular": (F.abs(qx) < FINE_LIMIT) & (F.abs(qy) < FINE_LIMIT),
        "cell_i": F.floor(qx),
        "cell_j": F.floor(qy),
    })


def cell_boxes(fine: DataFrame, keys: Sequence[str], level: int, weight: str | None) -> DataFrame:
    """Non-empty cells at ``level`` (side / 2**level): weight, coordinate count and bounding box.

    Scaling by a power of two is exact in floating point, so a level's cell
    indices halve (rounding down) into the indices of the level above.
    """
    scale = float(2**level)
    size = F.count(F.lit(1)) if weight is None else F.sum(weight)
    return (
        fine.withColumns({"ci": F.floor(F.col("qx") * scale), "cj": F.floor(F.col("qy") * scale)})
        .groupBy(*keys, "ci", "cj")
        .agg(
            size.cast("long").alias("size"), F.count(F.lit(1)).alias("n"),
            F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"), F.max("y").alias("y1"),
        )
    )


def pair_side(boxes: DataFrame, keys: Sequence[str], prefix: str) -> DataFrame:
    """Cell boxes as the ``a`` or ``b`` side of a pair of cells."""
    return boxes.select(
        *keys, F.col("ci").alias(f"{prefix}_i"), F.col("cj").alias(f"{prefix}_j"),
        *[F.col(c).alias(f"{prefix}_{c}") for c in ("size", "n", "x0", "x1", "y0", "y1")],
    )


def box_distances() -> tuple[Column, Column]:
    """(gap, reach): the least and the greatest distance that the boxes of a pair allow.

    Both use the same monotone double operations as the point test, so what they
    decide agrees exactly with testing every pair of points.
    """
    reach_x = F.greatest(F.col("a_x1") - F.col("b_x0"), F.col("b_x1") - F.col("a_x0"))
    reach_y = F.greatest(F.col("a_y1") - F.col("b_y0"), F.col("b_y1") - F.col("a_y0"))
    gap_x = F.greatest(F.col("b_x0") - F.col("a_x1"), F.col("a_x0") - F.col("b_x1"), F.lit(0.0))
    gap_y = F.greatest(F.col("b_y0") - F.col("a_y1"), F.col("a_y0") - F.col("b_y1"), F.lit(0.0))
    return F.sqrt(gap_x * gap_x + gap_y * gap_y), F.sqrt(reach_x * reach_x + reach_y * reach_y)


def _with_decision(pairs: DataFrame, d: str) -> DataFrame:
    """Add ``inside`` (every point pair within D) and ``outside`` (none) from the two boxes."""
    gap, reach = box_distances()
    return pairs.withColumns({"inside": reach <= F.col(d), "outside": gap > F.col(d)})


PAIR = ["a_i", "a_j", "b_i", "b_j", "a_size", "a_n", "b_size", "b_n", "inside", "outside"]


def cell_pairs(fine: DataFrame, keys: Sequence[str], d: str, weight: str | None) -> DataFrame:
    """Pairs of non-empty grid cells within each other's 7x7 block, with decisions.

    ``a_*`` is the cell, ``b_*`` the one at offset ``(di, dj)``.
    """
    boxes = cell_boxes(fine, keys, 0, weight)
    a = pair_side(boxes, keys, "a").select("*", F.inline(block_offsets(FAR_RADIUS))).withColumns(
        {"b_i": F.col("a_i") + F.col("di"), "b_j": F.col("a_j") + F.col("dj")}
    )
    pairs = a.join(pair_side(boxes, keys, "b"), [*keys, "b_i", "b_j"])
    return _with_decision(pairs, d).select(*keys, "di", "dj", *PAIR)


def child_pairs(pairs: DataFrame, a_boxes: DataFrame, b_boxes: DataFrame, keys: Sequence[str],
                carry: Sequence[str] = ()) -> DataFrame:
    """Split each pair of cells into the pairs of their non-empty child cells, given one level down."""
    def children(boxes: DataFrame, prefix: str) -> DataFrame:
        child = pair_side(boxes, keys, prefix)
        return child.withColumns({
            f"{prefix}_pi": F.shiftright(F.col(f"{prefix}_i"), 1),
            f"{prefix}_pj": F.shiftright(F.col(f"{prefix}_j"), 1),
        })

    parents = pairs.select(*keys, *carry, F.col("a_i").alias("a_pi"), F.col("a_j").alias("a_pj"),
                           F.col("b_i").alias("b_pi"), F.col("b_j").alias("b_pj"))
    return parents.join(children(a_boxes, "a"), [*keys, "a_pi", "a_pj"]).join(
        children(b_boxes, "b"), [*keys, "b_pi", "b_pj"]
    )


def _strip(q: Column) -> Column:
    """The strip of a scaled coordinate: a rising function, coarse only where ``q`` is far out."""
    return (
        F.when(F.abs(q) < FINE_LIMIT, F.floor(q / STRIP).cast("double"))
        .when(F.abs(q) < EXACT_LIMIT, F.floor(q / COARSE_FACTOR) * (COARSE_FACTOR / STRIP))
        .otherwise(q / STRIP)
    )


def far_matches(probes: DataFrame, targets: DataFrame, keys: Sequence[str], d: str) -> DataFrame:
    """Join far-out points to every target within D; ordinary points are left out on both sides.

    A strip is wider than the reach on both sides of a probe, so the strips of the
    two ends cover it. Targets of far-out points are far out themselves. Probe
    columns keep their names; target columns are prefixed ``t_``.
    """
    def ends(q: str) -> Column:
        return F.explode(F.array_distinct(F.array(_strip(F.col(q) - STRIP_REACH), _strip(F.col(q) + STRIP_REACH))))

    outer = (F.abs("qx") >= FINE_LIMIT - STRIP) | (F.abs("qy") >= FINE_LIMIT - STRIP)
    p = probes.where(outer).withColumn("sx", ends("qx")).withColumn("sy", ends("qy"))
    t = targets.where(outer).withColumns({"sx": _strip(F.col("qx")), "sy": _strip(F.col("qy"))})
    t = t.select(*[F.col(c).alias(f"t_{c}") for c in t.columns])
    joined = p.join(t, [p[k] == t[f"t_{k}"] for k in [*keys, "sx", "sy"]])
    return joined.where(planar_distance("x", "y", "t_x", "t_y") <= F.col(d))


def level_cells(df: DataFrame, level: int, prefix: str) -> DataFrame:
    scale = float(2**level)
    return df.withColumns({
        f"{prefix}_i": F.floor(F.col("qx") * scale), f"{prefix}_j": F.floor(F.col("qy") * scale)
    })


def _tested(probes: DataFrame, fine: DataFrame, pairs: DataFrame, keys: Sequence[str], level: int, d: str) -> DataFrame:
    """Contributions from testing the points of a few probes against those of the given cell pairs at ``level``."""
    a = level_cells(probes, level, "a").select(*keys, "a_i", "a_j", "x", "y", "w")
    b = level_cells(fine, level, "b").select(
        *keys, "b_i", "b_j", F.col("x").alias("tx"), F.col("y").alias("ty"), F.col("w").alias("tw")
    )
    joined = pairs.select(*keys, "a_i", "a_j", "b_i", "b_j").join(a, [*keys, "a_i", "a_j"]).join(b, [*keys, "b_i", "b_j"])
    return joined.where(planar_distance("x", "y", "tx", "ty") <= F.col(d)).select(
        *keys, "x", "y", "w", F.col("tw").alias("c"), F.lit(0).alias("probe")
    )


def _cell_pieces(points: DataFrame, pairs: DataFrame, keys: Sequence[str], level: int, prefix: str) -> DataFrame:
    """The coordinates of the ``prefix`` side of ``pairs``, in arrays of about PIECE a row."""
    cell = [*keys, f"{prefix}_i", f"{prefix}_j"]
    sizes = pairs.select(*cell, F.ceil(F.col(f"{prefix}_n") / PIECE).alias("pieces")).distinct()
    piece = F.pmod(F.xxhash64("x", "y"), F.col("pieces"))
    grouped = level_cells(points, level, prefix).join(sizes, cell).groupBy(*cell, piece.alias("piece")).agg(
        F.collect_list(F.struct("x", "y", "w")).alias("p")
    )
    return grouped.select(*cell, *[F.col(f"p.{c}").alias(f"{prefix}_{c}") for c in ("x", "y", "w")])


def cells_tested(
    probes: DataFrame, targets: DataFrame, pairs: DataFrame, keys: Sequence[str], level: int, d: str,
    factors: Sequence[float] = (1.0,),
) -> DataFrame:
    """Weight of the targets within each of ``factors`` times D, where cells are tested as arrays.

    ``pairs`` names cells at ``level`` and the range ``[lo, hi)`` of factors to test. Returns
    ``keys, x, y, w`` of the probes and ``c0, c1, ...``, one row for each pair that has a match.
    A cell meets all its targets in one place, so its matches are summed before they are moved.
    """
    # Few bytes make long tests here, so rows are spread by number and not by size.
    spread = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    joined = pairs.select(*keys, "a_i", "a_j", "b_i", "b_j", "lo", "hi")
    for prefix, points in (("b", targets), ("a", probes)):
        cell = [*keys, f"{prefix}_i", f"{prefix}_j"]
        joined = joined.repartition(spread, *cell).join(_cell_pieces(points, pairs, keys, level, prefix), cell)
    joined = joined.select(*keys, "lo", "hi", *[f"{p}_{c}" for p in "ab" for c in ("x", "y", "w")])
    counts = [f"c{i}" for i in range(len(factors))]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = [np.cumsum([0, *pc.list_value_length(batch[c]).to_numpy()]) for c in ("a_x", "b_x")]
            x, y, tx, ty, tw = (batch[c].flatten().to_numpy() for c in ("a_x", "a_y", "b_x", "b_y", "b_w"))
            found = np.zeros((len(counts), len(x)), np.int64)
            tests = zip(*(batch[c].to_numpy() for c in (d, "lo", "hi")))
            with np.errstate(over="ignore"):
                for row, (unit, lo, hi) in enumerate(tests):
                    a, b = (slice(e[row], e[row + 1]) for e in ends)
                    dx, dy = x[a, None] - tx[b], y[a, None] - ty[b]
                    dist = np.sqrt(dx * dx + dy * dy)
                    for i in range(lo, hi):
                        found[i, a] = np.where(dist <= factors[i] * unit, tw[b], 0).sum(1)
            hit = np.flatnonzero(found.any(0))
            rows = pa.array(np.repeat(np.arange(len(batch)), np.diff(ends[0]))[hit])
            points = [batch[c].flatten().take(pa.array(hit)) for c in ("a_x", "a_y", "a_w")]
            yield pa.RecordBatch.from_arrays(
                [*(batch[k].take(rows) for k in keys), *points, *(pa.array(c[hit]) for c in found)], [*keys, "x", "y", "w", *counts]
            )

    types = T.StructType([joined.schema[k] for k in keys])
    for name in ("x", "y", "w", *counts):
        types = types.add(name, T.DoubleType() if name in "xy" else T.LongType())
    return joined.mapInArrow(count, types)


def _wholesale(probes: DataFrame, inside: DataFrame, keys: Sequence[str], level: int) -> DataFrame:
    """Contributions of cells wholly within D of a probe's cell at ``level``."""
    return (
        level_cells(probes, level, "a").select(*keys, "a_i", "a_j", "x", "y", "w")
        .join(inside, [*keys, "a_i", "a_j"])
        .select(*keys, "x", "y", "w", "c", F.lit(0).alias("probe"))
    )


def neighbor_counts_by_coordinate(
    coords: DataFrame,
    keys: Sequence[str],
    d: str = "dist_threshold",
    at_most: str | None = None,
    probe_cells: DataFrame | None = None,
) -> DataFrame:
    """Exact neighbour count of every distinct coordinate, itself and equal points included.

    ``coords`` has ``keys`` (which include ``d`` and, if given, ``at_most``),
    ``x, y`` and ``w`` (points at that coordinate). Returns ``keys, x, y, w,
    neighbors``. With ``at_most`` only coordinates with ``neighbors <= at_most``
    are returned, and cells that provably exceed it are never probed. With
    ``probe_cells`` (some of ``keys`` plus ``cell_i, cell_j``) only coordinates
    in those grid cells are counted; all points still count as neighbours.
    """
    keys = list(keys)
    scaled = on_grid(coords, d)
    fine = scaled.where(F.col("regular"))
    far = scaled.where(~F.col("regular"))
    # Read twice below; pairs of cells out of each other's reach are not needed again.
    pairs = write_table(cell_pairs(fine, keys, d, "w").where(~F.col("outside")), "cell_pairs")

    lower = pairs.where(F.col("inside")).groupBy(*keys, "a_i", "a_j").agg(F.sum("b_size").alias("lower"))
    lower = lower.withColumnsRenamed({"a_i": "cell_i", "a_j": "cell_j"})
    if at_most is not None:
        lower = lower.where(F.col("lower") <= F.col(at_most))
    if probe_cells is not None:
        lower = lower.join(probe_cells, probe_cells.columns, "left_semi")
        far = far.join(probe_cells, probe_cells.columns, "left_semi")
    probes = fine.join(lower, [*keys, *CELL])
    base = probes.select(*keys, "x", "y", "w", F.col("lower").alias("c"), F.lit(1).alias("probe"))
    probe_cells_0 = lower.select(*keys, F.col("cell_i").alias("a_i"), F.col("cell_j").alias("a_j"))

    # Straddling pairs of probe cells: split large ones level by level and test
    # the points of small ones (or of the finest level). Each level's pair table
    # is small and is checkpointed, which keeps the plan short; refinement stops
    # at the first level without a large pair.
    straddling = pairs.join(probe_cells_0, [*keys, "a_i", "a_j"], "left_semi").where(~F.col("inside"))
    checkpoint_root(coords.sparkSession)
    large = F.col("a_n") * F.col("b_n") > REFINE_ABOVE

    def tested(some: DataFrame) -> DataFrame:
        if at_most is None and probe_cells is None:
            whole = some.withColumns({"lo": F.lit(0), "hi": F.lit(1)})
            return cells_tested(fine, fine, whole, keys, level, d).withColumnRenamed("c0", "c").withColumn("probe", F.lit(0))
        return _tested(probes, fine, some, keys, level, d)

    parts = []
    level = 0
    while True:
        straddling = straddling.checkpoint(eager=True)
        if level == MAX_LEVEL or straddling.where(large).isEmpty():
            parts.append(tested(straddling))
            break
        parts.append(tested(straddling.where(~large)))
        level += 1
        boxes = cell_boxes(fine, keys, level, "w")
        children = _with_decision(child_pairs(straddling.where(large), boxes, boxes, keys), d).select(*keys, *PAIR)
        inside = children.where(F.col("inside")).groupBy(*keys, "a_i", "a_j").agg(F.sum("b_size").alias("c"))
        parts.append(_wholesale(probes, inside, keys, level))
        straddling = children.where(~F.col("inside") & ~F.col("outside"))

    far_cols = [*keys, "x", "y", "w", "regular", "qx", "qy"]
    matches = far_matches(far.select(*far_cols), scaled.select(*far_cols), keys, d)
    far_base = far.select(*keys, "x", "y", "w", F.lit(0).cast("long").alias("c"), F.lit(1).alias("probe"))
    far_to_probe = matches.select(*keys, "x", "y", "w", F.col("t_w").alias("c"), F.lit(0).alias("probe"))
    far_to_target = matches.where(F.col("t_regular")).select(
        *[F.col(f"t_{k}").alias(k) for k in keys],
        F.col("t_x").alias("x"), F.col("t_y").alias("y"), F.col("t_w").alias("w"),
        F.col("w").alias("c"), F.lit(0).alias("probe"),
    )

    contributions = base
    for part in [*parts, far_base, far_to_probe, far_to_target]:
        contributions = contributions.unionByName(part)
    counts = (
        contributions.groupBy(*keys, "x", "y")
        .agg(F.first("w").alias("w"), F.sum("c").cast("long").alias("neighbors"), F.max("probe").alias("probe"))
        .where(F.col("probe") == 1)
        .drop("probe")
    )
    if at_most is not None:
        counts = counts.where(F.col("neighbors") <= F.col(at_most))
    return counts


def point_neighbor_counts(
    points: DataFrame, keys: Sequence[str], d: str = "dist_threshold", at_most: str | None = None
) -> DataFrame:
    """``points`` with a ``neighbors`` column (optionally only those with at most ``at_most``).

    Points at equal coordinates share one count, computed once; the per-point
    rows are recovered with an equi-join on the coordinates.
    """
    keys = list(keys)
    counts = neighbor_counts_by_coordinate(coordinate_weights(points, keys), keys, d, at_most)
    return points.join(counts.drop("w"), [*keys, "x", "y"])


def distance_pairs(points: DataFrame, keys: Sequence[str], ident: str, d: str = "dist_threshold") -> DataFrame:
    """Every unordered pair of distinct points within D: ``keys, id_a, id_b, dist`` with ``id_a < id_b``.

    Each pair of cells is visited once (offsets in a half plane), and pairs in
    the same cell once by id order. Cell pairs whose boxes are farther apart
    than D are skipped before any point is joined.
    """
    keys = list(keys)
    pts = on_grid(points.select(*keys, ident, "x", "y"), d)
    fine = pts.where(F.col("regular"))
    far = pts.where(~F.col("regular"))
    half = (F.col("di") > 0) | ((F.col("di") == 0) & (F.col("dj") >= 0))
    pairs = cell_pairs(fine, keys, d, None).where(half & ~F.col("outside")).select(
        *keys, F.col("a_i").alias("cell_i"), F.col("a_j").alias("cell_j"), "di", "dj",
        F.col("b_i").alias("t_i"), F.col("b_j").alias("t_j"),
    )
    b = fine.select(*keys, F.col("cell_i").alias("t_i"), F.col("cell_j").alias("t_j"),
                    F.col(ident).alias("b_id"), F.col("x").alias("bx"), F.col("y").alias("by"))
    near = (
        fine.select(*keys, *CELL, F.col(ident).alias("a_id"), F.col("x").alias("ax"), F.col("y").alias("ay"))
        .join(pairs, [*keys, *CELL])
        .join(b, [*keys, "t_i", "t_j"])
        .where((F.col("di") != 0) | (F.col("dj") != 0) | (F.col("a_id") < F.col("b_id")))
        .withColumn("dist", planar_distance("ax", "ay", "bx", "by"))
        .where(F.col("dist") <= F.col(d))
        .select(*keys, F.least("a_id", "b_id").alias("id_a"), F.greatest("a_id", "b_id").alias("id_b"), "dist")
    )
    far_cols = [*keys, ident, "x", "y", "regular", "qx", "qy"]
    matches = far_matches(far.select(*far_cols), pts.select(*far_cols), keys, d)
    far_pairs = (
        matches.where(F.col("t_regular") | (F.col(ident) < F.col(f"t_{ident}")))
        .select(*keys, F.least(ident, f"t_{ident}").alias("id_a"), F.greatest(ident, f"t_{ident}").alias("id_b"),
                planar_distance("x", "y", "t_x", "t_y").alias("dist"))
        .where(F.col("id_a") != F.col("id_b"))
    )
    return near.unionByName(far_pairs)

