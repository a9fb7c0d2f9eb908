"""Outlier, k-center and frequent-item reports over an event log and embeddings.

Events give 2-D points (``x = value``, ``y`` = JSON field ``k`` of ``props``)
and integer items (``floor(value / 10)`` at position ``event_id``); both are
bags, so repeated rows count each time. The parameters are fixed per report.
Every report is one global group: the grouped operators run with no keys,
aggregates are global, and the few scalars that parametrise a later step
(the bag size, the learned radius) are read once and passed as literals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.operators import frequent as fq
from sparkmine.operators import grid, neighbors
from sparkmine.operators.farthest_first import PLANAR, VECTOR, group_radius, kcenter_centers, nearest_center
from sparkmine.sources.items import event_items
from sparkmine.sources.points import event_points
from sparkmine.sources.tables import read_table
from sparkmine.sources.vectors import embedding_vectors

ALL: list[str] = []
EXACT_KEYS = ["dist_threshold", "min_neighbors"]
GRID_D, GRID_M = 3.0, 3
AUTO_K, AUTO_L, AUTO_M = 8, 4, 10
PHI, EPSILON, DELTA, SEED = 0.0625, 0.03125, 0.1, 42
EMBEDDING_DIM, EMBEDDING_K, EMBEDDING_L = 64, 8, 4
POINT_ORDER = ["event_id", "x", "y"]


def _points(spark: SparkSession, tables_dir: str, d: float | None = GRID_D, m: int = GRID_M) -> DataFrame:
    pts = event_points(read_table(spark, tables_dir, "events")).withColumn("min_neighbors", F.lit(m).cast("long"))
    return pts if d is None else pts.withColumn("dist_threshold", F.lit(float(d)))


def _labelled(pts: DataFrame) -> DataFrame:
    return grid.labelled_cells(grid.assign_cells(pts), ALL, "min_neighbors")


def events_grid_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid class totals of event points at D = 3, M = 3."""
    return grid.label_totals(_labelled(_points(spark, tables_dir)), ALL)


def events_exact_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event rows with at most 3 points within distance 3, themselves included."""
    counted = neighbors.point_neighbor_counts(_points(spark, tables_dir), EXACT_KEYS, at_most="min_neighbors")
    return counted.select("event_id", "x", "y", "neighbors")


def events_outlier_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event points: exact outlier count beside the grid's sure and uncertain counts (D = 3, M = 3).

    Per-cell sizes and exact outlier coordinates are summed in one global
    aggregation over their union, so the one-row result needs no join.
    """
    pts = _points(spark, tables_dir)
    labelled = _labelled(pts).select(
        F.col("size").alias("n"),
        F.when(F.col("label") == grid.SURE_OUTLIER, F.col("size")).alias("sure"),
        F.when(F.col("label") == grid.UNCERTAIN, F.col("size")).alias("uncertain"),
        F.lit(None).cast("long").alias("exact"),
    )
    coords = neighbors.coordinate_weights(pts, EXACT_KEYS)
    exact = neighbors.neighbor_counts_by_coordinate(coords, EXACT_KEYS, at_most="min_neighbors").select(
        F.lit(None).cast("long").alias("n"), F.lit(None).cast("long").alias("sure"),
        F.lit(None).cast("long").alias("uncertain"), F.col("w").alias("exact"),
    )

    def total(c: str):
        return F.coalesce(F.sum(c), F.lit(0)).cast("long")

    return labelled.unionByName(exact).agg(
        total("n").alias("n_points"), total("exact").alias("exact_outliers"),
        total("sure").alias("sure_outliers"), total("uncertain").alias("uncertain_points"),
    )


def events_auto_radius_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coreset k-center radius of event points (K = 8, 4 shards), then grid counts with D = radius, M = 10.

    The radius is one scalar: it is read once and becomes the literal D of the
    grid step. Counts are null when the radius is 0 (no grid exists then). Without
    points there is no row.
    """
    pts = _points(spark, tables_dir, d=None, m=AUTO_M)
    centers, _ = kcenter_centers(pts, ALL, "event_id", POINT_ORDER, PLANAR, AUTO_K, AUTO_L)
    stats = nearest_center(pts, centers.select("center_rank", "x", "y"), ALL, PLANAR).agg(
        F.count(F.lit(1)).alias("n_points"), F.max("dist").alias("radius")
    ).first()
    n_points, radius = int(stats["n_points"]), stats["radius"]
    schema = "n_points bigint, radius double, sure_outliers bigint, uncertain_points bigint"
    if n_points == 0:
        return spark.createDataFrame([], schema)
    if radius <= 0:
        return spark.createDataFrame([(n_points, radius, None, None)], schema)
    totals = grid.label_totals(_labelled(pts.withColumn("dist_threshold", F.lit(float(radius)))), ALL)
    return totals.select(
        F.lit(n_points).cast("long").alias("n_points"), F.lit(float(radius)).alias("radius"),
        "sure_outliers", "uncertain_points",
    )


def _event_item_inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    items = event_items(read_table(spark, tables_dir, "events"))
    n = items.count()
    settings = {"n_items": F.lit(n).cast("long"), "phi": F.lit(PHI), "epsilon": F.lit(EPSILON),
                "delta": F.lit(DELTA)}
    sizes = spark.createDataFrame(
        [(n, n, PHI, EPSILON, DELTA)], "t bigint, n_items bigint, phi double, epsilon double, delta double"
    )
    return items.withColumns(settings), sizes


def frequent_item_marks(occ: DataFrame, sizes: DataFrame, keys: list[str], seed=SEED) -> DataFrame:
    """``keys, method, item, mark`` for the exact, reservoir and sticky reports of one item bag."""
    truth = fq.frequent(fq.item_counts(occ, keys), sizes, keys)
    sample = fq.reservoir_sample(occ, keys, seed, tie_breaks=("seq", "item")).select(*keys, "item").distinct()
    sticky = fq.sticky_frequent(fq.sticky_table(occ, keys, seed), sizes, keys)
    parts = [
        fq.mark_items(truth, truth, keys).withColumn("method", F.lit("exact")),
        fq.mark_items(sample, truth, keys).withColumn("method", F.lit("reservoir")),
        fq.mark_items(sticky, truth, keys).withColumn("method", F.lit("sticky")),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select(*keys, "method", "item", "mark")


def events_frequent_items_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact, reservoir and sticky frequent items of event-derived items, with +/- marks."""
    occ, sizes = _event_item_inputs(spark, tables_dir)
    return frequent_item_marks(occ, sizes, ALL).select("method", "item", "mark")


def embeddings_kcenter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coreset k-center centers of the 64-dimensional embeddings (K = 8, 4 shards) and their radius."""
    vecs = embedding_vectors(read_table(spark, tables_dir, "embeddings"), EMBEDDING_DIM)
    centers, _ = kcenter_centers(vecs, ALL, "vec_id", ["vec_id"], VECTOR, EMBEDDING_K, EMBEDDING_L)
    radius = group_radius(vecs, centers.select("center_rank", "vec"), ALL, VECTOR).first()["radius"]
    return centers.select("center_rank", "vec_id", F.lit(radius).cast("double").alias("radius"))
