"""Per-set outlier reports over the ``points`` and ``point_sets`` tables.

A point is a distinct ``point_id`` with finite coordinates; each 2-D set
brings its own distance threshold D and neighbour threshold M. Grid reports
use only per-cell aggregates; exact reports count neighbours with the pruned
cell-pair join of :mod:`sparkmine.operators.neighbors`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmine.operators import density, grid, neighbors
from sparkmine.operators.clear_days import outlier_spans
from sparkmine.operators.radius_counts import counts_within
from sparkmine.operators.selection import top_per_group
from sparkmine.plans.output import write_table
from sparkmine.sources.catalog import bounded_broadcast, planar_sets
from sparkmine.sources.points import points_with_settings, usable_points
from sparkmine.sources.tables import read_table

SET = ["set_id"]
# Grouping keys of the exact jobs: the set and its thresholds (constant per set).
EXACT_KEYS = ["set_id", "dist_threshold", "min_neighbors"]
SWEEP_FACTORS = [0.25, 0.5, 1.0, 2.0, 4.0]
TOP_ROWS = 10


def _points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return points_with_settings(
        read_table(spark, tables_dir, "points"), read_table(spark, tables_dir, "point_sets"), require_threshold=True
    )


def _sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return planar_sets(read_table(spark, tables_dir, "point_sets")).where(F.col("dist_threshold").isNotNull())


def _zero_fill(sets: DataFrame, totals: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    joined = sets.select(*keys).join(totals, keys, "left")
    return joined.select(*keys, *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])


def point_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable points per 2-D set (zero for a set without any)."""
    sets = planar_sets(read_table(spark, tables_dir, "point_sets")).select("set_id")
    counts = usable_points(read_table(spark, tables_dir, "points")).groupBy("set_id").agg(
        F.count(F.lit(1)).alias("n_points")
    )
    return _zero_fill(sets, counts, SET, ["n_points"])


def assign_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The grid cell of every point for its set's distance threshold."""
    cells = grid.assign_cells(_points(spark, tables_dir))
    return cells.select("set_id", "point_id", "x", "y", "cell_i", "cell_j")


def cell_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points per non-empty grid cell of every set."""
    return grid.cell_counts(grid.assign_cells(_points(spark, tables_dir)), SET)


def cell_neighborhoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per non-empty cell: its size and the points of its 3x3 and 7x7 blocks."""
    counts = grid.cell_counts(grid.assign_cells(_points(spark, tables_dir)), SET)
    return grid.cell_neighborhoods(counts, SET).select("set_id", "cell_i", "cell_j", "size", "n3", "n7")


def _labelled(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    cells = grid.assign_cells(_points(spark, tables_dir))
    return cells, grid.labelled_cells(cells, SET, "min_neighbors")


def point_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every point with its cell, block counts and grid class."""
    cells, labelled = _labelled(spark, tables_dir)
    return grid.label_points(cells, labelled, ["set_id", "min_neighbors"]).select(
        "set_id", "point_id", "x", "y", "cell_i", "cell_j", "n3", "n7", "label"
    )


def classify_points(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Grid class of every point, written as a table."""
    return write_table(point_labels(spark, tables_dir), "point_labels", out)


def approx_outlier_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per set, how many points the grid calls sure outliers, uncertain and non-outliers."""
    _, labelled = _labelled(spark, tables_dir)
    totals = grid.label_totals(labelled, SET)
    return _zero_fill(_sets(spark, tables_dir), totals, SET, ["sure_outliers", "uncertain_points", "non_outliers"])


def top_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten largest non-empty cells of every set (size descending, then cell)."""
    counts = grid.cell_counts(grid.assign_cells(_points(spark, tables_dir)), SET)
    ranked = top_per_group(counts, SET, [F.desc("size"), F.asc("cell_i"), F.asc("cell_j")], TOP_ROWS)
    return ranked.select("set_id", F.col("rank").cast("int").alias("rank"), "cell_i", "cell_j", "size")


def cell_size_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many non-empty cells of each set hold exactly ``size`` points."""
    counts = grid.cell_counts(grid.assign_cells(_points(spark, tables_dir)), SET)
    return counts.groupBy("set_id", "size").agg(F.count(F.lit(1)).alias("n_cells"))


def grid_outlier_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid class totals per set at 0.25, 0.5, 1, 2 and 4 times its distance threshold."""
    factors = F.array(*[F.lit(f) for f in SWEEP_FACTORS])
    pts = (
        _points(spark, tables_dir)
        .withColumn("factor", F.explode(factors))
        .withColumn("dist_threshold", F.col("factor") * F.col("dist_threshold"))
    )
    keys = ["set_id", "factor", "dist_threshold"]
    labelled = grid.labelled_cells(grid.assign_cells(pts), keys, "min_neighbors")
    totals = grid.label_totals(labelled, keys)
    grid_keys = (
        _sets(spark, tables_dir)
        .withColumn("factor", F.explode(factors))
        .withColumn("dist_threshold", F.col("factor") * F.col("dist_threshold"))
    )
    return _zero_fill(grid_keys, totals, keys, ["sure_outliers", "uncertain_points", "non_outliers"])


# ---------------------------------------------------------------- exact counts


def _coordinate_counts(spark: SparkSession, tables_dir: str, at_most: str | None = None) -> DataFrame:
    coords = neighbors.coordinate_weights(_points(spark, tables_dir), EXACT_KEYS)
    return neighbors.neighbor_counts_by_coordinate(coords, EXACT_KEYS, at_most=at_most)


def distance_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every unordered pair of distinct points of a set within its distance threshold."""
    pairs = neighbors.distance_pairs(_points(spark, tables_dir), EXACT_KEYS, "point_id")
    return pairs.select("set_id", "id_a", "id_b", "dist")


def neighbor_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every point with the number of points of its set within D, itself included."""
    counted = neighbors.point_neighbor_counts(_points(spark, tables_dir), EXACT_KEYS)
    return counted.select("set_id", "point_id", "x", "y", "neighbors")


def exact_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exact (D, M) outliers: points with at most M points within D."""
    counted = neighbors.point_neighbor_counts(_points(spark, tables_dir), EXACT_KEYS, at_most="min_neighbors")
    return counted.select("set_id", "point_id", "x", "y", "neighbors")


def top_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten exact outliers of each set with the fewest neighbours (then smallest id)."""
    outliers = exact_outliers(spark, tables_dir)
    ranked = top_per_group(outliers, SET, [F.asc("neighbors"), F.asc("point_id")], TOP_ROWS)
    return ranked.select("set_id", F.col("rank").cast("int").alias("rank"), "point_id", "x", "y", "neighbors")


def neighbor_count_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many points of each set have each neighbour count."""
    counts = _coordinate_counts(spark, tables_dir)
    return counts.groupBy("set_id", "neighbors").agg(F.sum("w").cast("long").alias("n_points"))


def _exact_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    outliers = _coordinate_counts(spark, tables_dir, at_most="min_neighbors")
    return outliers.groupBy("set_id").agg(F.sum("w").cast("long").alias("exact_outliers"))


def outlier_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per set: points, exact outliers, and the grid's sure and uncertain counts."""
    _, labelled = _labelled(spark, tables_dir)
    grid_totals = labelled.groupBy("set_id").agg(
        F.sum("size").alias("n_points"),
        F.sum(F.when(F.col("label") == grid.SURE_OUTLIER, F.col("size"))).alias("sure_outliers"),
        F.sum(F.when(F.col("label") == grid.UNCERTAIN, F.col("size"))).alias("uncertain_points"),
    )
    totals = grid_totals.join(_exact_totals(spark, tables_dir), SET, "full")
    return _zero_fill(
        _sets(spark, tables_dir), totals, SET, ["n_points", "exact_outliers", "sure_outliers", "uncertain_points"]
    )


def outlier_class_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per set and grid class: points with the class and how many are exact outliers.

    Points at one coordinate share a cell, so exact outliers are matched to
    classes per coordinate, never per point.
    """
    _, labelled = _labelled(spark, tables_dir)
    per_label = labelled.groupBy("set_id", "label").agg(F.sum("size").cast("long").alias("n_points"))
    outliers = grid.assign_cells(_coordinate_counts(spark, tables_dir, at_most="min_neighbors"))
    outlier_labels = (
        outliers.join(labelled.select("set_id", "cell_i", "cell_j", "label"), ["set_id", "cell_i", "cell_j"])
        .groupBy("set_id", "label")
        .agg(F.sum("w").cast("long").alias("exact_outliers"))
    )
    return per_label.join(outlier_labels, ["set_id", "label"], "left").select(
        "set_id", "label", "n_points", F.coalesce("exact_outliers", F.lit(0)).cast("long").alias("exact_outliers")
    )


def refine_uncertain_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every grid-uncertain point settled by its exact neighbour count."""
    cells, labelled = _labelled(spark, tables_dir)
    uncertain_cells = labelled.where(F.col("label") == grid.UNCERTAIN).select("set_id", "cell_i", "cell_j")
    coords = neighbors.coordinate_weights(cells, EXACT_KEYS)
    counts = neighbors.neighbor_counts_by_coordinate(coords, EXACT_KEYS, probe_cells=uncertain_cells)
    uncertain = grid.label_points(cells, labelled, ["set_id", "min_neighbors"]).where(
        F.col("label") == grid.UNCERTAIN
    )
    return uncertain.join(counts.drop("w"), [*EXACT_KEYS, "x", "y"]).select(
        "set_id", "point_id", "n3", "n7", "neighbors", (F.col("neighbors") <= F.col("min_neighbors")).alias("is_outlier")
    )


def neighbor_counts_within_radius(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every point's exact neighbour count at 0.25, 0.5, 1, 2 and 4 times its set's threshold.

    Shows how the counts react to D before one is chosen. All radii are settled in
    one traversal, and points at equal coordinates share their counts.
    """
    points = _points(spark, tables_dir).where(F.col("dist_threshold") > 0)
    coords = neighbors.coordinate_weights(points, ["set_id", "dist_threshold"])
    counts = counts_within(coords, coords, ["set_id", "dist_threshold"], SWEEP_FACTORS)
    radii = F.array(*[
        F.struct(F.lit(f).alias("factor"), (F.lit(f) * F.col("dist_threshold")).alias("radius"),
                 F.col(f"c{i}").alias("neighbors"))
        for i, f in enumerate(SWEEP_FACTORS)
    ])
    return points.join(counts, ["set_id", "dist_threshold", "x", "y"]).select("set_id", "point_id", F.inline(radii))


def outliers_by_load_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per set and load day: points and exact outliers so far, and how many appeared and were resolved."""
    sets = _sets(spark, tables_dir).where(F.col("dist_threshold") > 0).select(*EXACT_KEYS)
    points = usable_points(read_table(spark, tables_dir, "points"), "loaded_at").join(bounded_broadcast(sets), SET)
    points = points.withColumn("day", F.to_date("loaded_at"))
    spans = outlier_spans(points, EXACT_KEYS, "min_neighbors")
    zero = F.lit(0).cast("long")
    daily = (
        points.groupBy("set_id", "day").agg(F.count(F.lit(1)).alias("loaded"))
        .select("set_id", "day", "loaded", zero.alias("new"), zero.alias("resolved"))
        .unionByName(spans.select("set_id", "day", zero.alias("loaded"), F.col("w").alias("new"), zero.alias("resolved")))
        .unionByName(spans.where(F.col("clear_day").isNotNull()).select(
            "set_id", F.col("clear_day").alias("day"), zero.alias("loaded"), zero.alias("new"),
            F.col("w").alias("resolved"),
        ))
        .groupBy("set_id", "day").agg(*[F.sum(c).alias(c) for c in ("loaded", "new", "resolved")])
    )
    so_far = Window.partitionBy("set_id").orderBy("day")
    return daily.select(
        "set_id", F.col("day").alias("load_date"), F.sum("loaded").over(so_far).alias("n_points"),
        F.sum(F.col("new") - F.col("resolved")).over(so_far).alias("outliers"),
        F.col("new").alias("new_outliers"), F.col("resolved").alias("resolved_outliers"),
    )


def density_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per set, clusters of any shape among the points that are no outliers, and the outliers at their edges."""
    points = _points(spark, tables_dir).where(F.col("dist_threshold") > 0).select(*EXACT_KEYS, "point_id", "x", "y")
    return density.density_clusters(points, EXACT_KEYS, "min_neighbors").select(
        "set_id", "point_id", "is_outlier", "cluster_id"
    )
