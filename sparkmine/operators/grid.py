"""Grid-approximate (D, M) outlier detection.

Points are binned into square cells of side D / (2 * sqrt(2)). For a point in
cell c, every point of the 3x3 block around c lies within D of it, and every
point outside the 7x7 block lies farther than D. So with N3 and N7 the point
counts of those blocks, N3 <= neighbours <= N7, and a point is

* ``non-outlier`` when N3 > M,
* ``sure-outlier`` when N7 <= M,
* ``uncertain`` otherwise.

Everything is computed per non-empty cell: the per-point pass is a single
equi-join of points to their cell's label. Cell counts use map-side partial
aggregation, so a cell holding a third of all points costs no more than any
other; the neighbourhood sums move only one row per (cell, offset).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmine.functions.geometry import FAR_RADIUS, NEAR_RADIUS, block_offsets, cell_index, cell_side

NON_OUTLIER = "non-outlier"
SURE_OUTLIER = "sure-outlier"
UNCERTAIN = "uncertain"
CELL = ["cell_i", "cell_j"]


def assign_cells(points: DataFrame, dist_threshold: str = "dist_threshold", x: str = "x", y: str = "y") -> DataFrame:
    """Add ``cell_i, cell_j``: the grid cell of each point for its distance threshold."""
    side = cell_side(dist_threshold)
    return points.withColumns({"cell_i": cell_index(x, side), "cell_j": cell_index(y, side)})


def cell_counts(cells: DataFrame, keys: Sequence[str], weight: str | None = None) -> DataFrame:
    """Points per non-empty cell: ``keys, cell_i, cell_j, size``."""
    size = F.count(F.lit(1)) if weight is None else F.sum(weight)
    return cells.groupBy(*keys, *CELL).agg(size.cast("long").alias("size"))


def cell_neighborhoods(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``n3, n7`` to each non-empty cell: points in its 3x3 and 7x7 blocks.

    Each cell sends its size to the 49 cells of its 7x7 block; one aggregation
    per target cell sums them, and targets that received nothing from
    themselves (empty cells) are dropped.
    """
    spread = counts.select(*keys, *CELL, "size", F.inline(block_offsets(FAR_RADIUS)))
    near = (F.abs("di") <= NEAR_RADIUS) & (F.abs("dj") <= NEAR_RADIUS)
    own = (F.col("di") == 0) & (F.col("dj") == 0)
    spread = spread.select(
        *keys,
        F.try_add("cell_i", "di").alias("cell_i"),
        F.try_add("cell_j", "dj").alias("cell_j"),
        F.when(own, F.col("size")).alias("own_size"),
        F.when(near, F.col("size")).alias("near_size"),
        F.col("size").alias("far_size"),
    )
    return (
        spread.groupBy(*keys, *CELL)
        .agg(
            F.sum("own_size").alias("size"),
            F.coalesce(F.sum("near_size"), F.lit(0)).cast("long").alias("n3"),
            F.sum("far_size").cast("long").alias("n7"),
        )
        .where(F.col("size").isNotNull())
    )


def grid_label(n3: str | Column, n7: str | Column, m: str | Column) -> Column:
    """The grid class of a point from its block counts and the neighbour threshold M."""
    n3, n7, m = (F.col(c) if isinstance(c, str) else c for c in (n3, n7, m))
    return F.when(n3 > m, F.lit(NON_OUTLIER)).when(n7 <= m, F.lit(SURE_OUTLIER)).otherwise(F.lit(UNCERTAIN))


def labelled_cells(cells: DataFrame, keys: Sequence[str], m: str, weight: str | None = None) -> DataFrame:
    """Per non-empty cell: ``keys, m, cell_i, cell_j, size, n3, n7, label``.

    ``cells`` holds points with ``cell_i, cell_j`` and the threshold column ``m``,
    which is constant within a group of ``keys`` and so rides along as a key.
    """
    group = [*keys, m]
    hoods = cell_neighborhoods(cell_counts(cells, group, weight), group)
    return hoods.withColumn("label", grid_label("n3", "n7", m))


def label_points(cells: DataFrame, labelled: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Attach ``n3, n7, label`` of each point's cell to the point rows."""
    return cells.join(labelled.select(*keys, *CELL, "n3", "n7", "label"), [*keys, *CELL])


def label_totals(labelled: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Points per class for each group: ``sure_outliers, uncertain_points, non_outliers``."""
    def total(label: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("label") == label, F.col("size"))), F.lit(0)).cast("long")

    return labelled.groupBy(*keys).agg(
        total(SURE_OUTLIER).alias("sure_outliers"),
        total(UNCERTAIN).alias("uncertain_points"),
        total(NON_OUTLIER).alias("non_outliers"),
    )
