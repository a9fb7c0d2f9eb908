"""Per-set k-center reports over ``points`` / ``vectors`` and ``point_sets``.

Centers come from farthest-first traversal, either over all of a set's points
or through shard coresets: the traversal with K inside each shard
``pmod(id, L)``, then once more over the union of the shard centers. Radii are
always measured over all points of the set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.operators import grid, neighbors
from sparkmine.operators.farthest_first import (
    PLANAR,
    VECTOR,
    farthest_first,
    group_radius,
    kcenter_centers as coreset_centers,
    kcenter_coresets,
    nearest_center as nearest,
)
from sparkmine.operators.metric_outliers import vector_outliers
from sparkmine.operators.selection import top_per_group
from sparkmine.plans.output import write_table
from sparkmine.session import checkpoint_root, run_folder
from sparkmine.sources.catalog import bounded_broadcast
from sparkmine.sources.points import points_with_settings
from sparkmine.sources.tables import read_table
from sparkmine.sources.vectors import usable_vectors, vector_rows

SET = ["set_id"]
PLANAR_KEYS = ["set_id", "k_centers", "shards"]
VECTOR_KEYS = ["set_id", "dim", "k_centers", "shards"]
SHARD_SWEEP = [1, 2, 4, 8, 16, 32]
TOP_ROWS = 10


def _points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return points_with_settings(read_table(spark, tables_dir, "points"), read_table(spark, tables_dir, "point_sets"))


def _vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usable_vectors(read_table(spark, tables_dir, "vectors"), read_table(spark, tables_dir, "point_sets"))


def _final_centers(points: DataFrame, keys: list[str], ident: str, metric) -> DataFrame:
    centers, _ = coreset_centers(points, keys, ident, [ident], metric, "k_centers", "shards")
    return centers


# ------------------------------------------------------------------ 2-D sets


def farthest_first_centers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """K centers per set by farthest-first traversal over all of its points."""
    centers = farthest_first(_points(spark, tables_dir), PLANAR_KEYS, ["point_id"], PLANAR, "k_centers")
    return centers.select("set_id", "center_rank", "point_id", "x", "y")


def kcenter_coreset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round one of the coreset method: K traversal centers within each shard."""
    cores = kcenter_coresets(_points(spark, tables_dir), PLANAR_KEYS, "point_id", ["point_id"], PLANAR,
                             "k_centers", "shards")
    return cores.select("set_id", "shard", "center_rank", "point_id", "x", "y")


def kcenter_centers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """K final centers per set: the traversal over the union of the shard coresets."""
    centers = _final_centers(_points(spark, tables_dir), PLANAR_KEYS, "point_id", PLANAR)
    return centers.select("set_id", "center_rank", "point_id", "x", "y")


def _nearest(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    pts = _points(spark, tables_dir)
    centers = _final_centers(pts, PLANAR_KEYS, "point_id", PLANAR)
    places = pts.select("set_id", "point_id", "x", "y")
    return nearest(places, centers.select("set_id", "center_rank", "x", "y"), SET, PLANAR), centers


def nearest_center(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every point's nearest final center (ties to the smaller rank) and its distance."""
    assigned, _ = _nearest(spark, tables_dir)
    return assigned.select("set_id", "point_id", "center_rank", "dist")


def kcenter_radius(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per set, the largest distance from any point to its nearest final center."""
    assigned, _ = _nearest(spark, tables_dir)
    return assigned.groupBy("set_id").agg(F.max("dist").alias("radius"))


def fft_radius_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Radius of the first k traversal centers for every k up to the number chosen."""
    centers = farthest_first(_points(spark, tables_dir), PLANAR_KEYS, ["point_id"], PLANAR, "k_centers",
                             with_radius=True)
    return centers.select("set_id", (F.col("center_rank") + 1).cast("int").alias("k"),
                          F.col("radius_after").alias("radius"))


def kcenter_radius_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per set, the radius of the traversal over all points beside the coreset radius."""
    pts = _points(spark, tables_dir)
    full = farthest_first(pts, PLANAR_KEYS, ["point_id"], PLANAR, "k_centers", with_radius=True)
    fft = full.groupBy("set_id").agg(F.max_by("radius_after", "center_rank").alias("fft_radius"))
    centers = _final_centers(pts, PLANAR_KEYS, "point_id", PLANAR)
    coreset = group_radius(pts, centers.select("set_id", "center_rank", "x", "y"), SET, PLANAR)
    return fft.join(coreset.withColumnRenamed("radius", "coreset_radius"), SET)


def coreset_shard_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coreset size and radius per set for 1, 2, 4, 8, 16 and 32 shards."""
    pts = _points(spark, tables_dir).drop("shards").withColumn(
        "shards", F.explode(F.array(*[F.lit(v) for v in SHARD_SWEEP]))
    )
    centers, cores = coreset_centers(pts, PLANAR_KEYS, "point_id", ["point_id"], PLANAR, "k_centers", "shards")
    sizes = cores.groupBy("set_id", "shards").agg(F.countDistinct("point_id").alias("coreset_points"))
    radius = group_radius(pts, centers.select("set_id", "shards", "center_rank", "x", "y"), ["set_id", "shards"],
                          PLANAR)
    return sizes.join(radius, ["set_id", "shards"]).select(
        "set_id", F.col("shards").cast("int").alias("shards"), "coreset_points", "radius"
    )


def cluster_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per final center: the points nearest to it, their largest and mean distance."""
    assigned, centers = _nearest(spark, tables_dir)
    profile = assigned.groupBy("set_id", "center_rank").agg(
        F.count(F.lit(1)).alias("n_points"), F.max("dist").alias("max_dist"), F.avg("dist").alias("mean_dist")
    )
    return profile.join(centers.select("set_id", "center_rank", "point_id"), ["set_id", "center_rank"]).select(
        "set_id", "center_rank", "point_id", "n_points", "max_dist", "mean_dist"
    )


def farthest_from_centers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten points per set farthest from their nearest final center."""
    assigned, _ = _nearest(spark, tables_dir)
    ranked = top_per_group(assigned, SET, [F.desc("dist"), F.asc("point_id")], TOP_ROWS)
    return ranked.select("set_id", F.col("rank").cast("int").alias("rank"), "point_id", "x", "y", "dist")


def cluster_clean_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every point with its cluster's center, where exact outliers neither form nor join clusters.

    A far-off point would claim a center of its own and stretch the radius, so the
    (D, M) outliers of a set are set aside first; they have no center.
    """
    keys = ["set_id", "dist_threshold", "min_neighbors"]
    pts = _points(spark, tables_dir).where(F.col("dist_threshold") > 0)
    outlying = neighbors.neighbor_counts_by_coordinate(
        neighbors.coordinate_weights(pts, keys), keys, at_most="min_neighbors"
    ).select("set_id", "x", "y", F.lit(True).alias("is_outlier"))
    checkpoint_root(spark)
    marked = pts.join(outlying, ["set_id", "x", "y"], "left").checkpoint()
    clean = marked.where(F.col("is_outlier").isNull())
    centers = _final_centers(clean, PLANAR_KEYS, "point_id", PLANAR).checkpoint()
    names = centers.select("set_id", "center_rank", F.col("point_id").alias("center_id"))
    assigned = nearest(clean, centers.select("set_id", "center_rank", "x", "y"), SET, PLANAR).join(
        bounded_broadcast(names), ["set_id", "center_rank"]
    )
    return assigned.select("set_id", "point_id", F.lit(False).alias("is_outlier"), "center_id", "dist").unionByName(
        marked.where("is_outlier").select("set_id", "point_id", "is_outlier", F.lit(None).cast("long").alias("center_id"),
                                          F.lit(None).cast("double").alias("dist"))
    )


def _auto_radius(spark: SparkSession, tables_dir: str):
    pts = _points(spark, tables_dir)
    centers = _final_centers(pts, PLANAR_KEYS, "point_id", PLANAR)
    radius = group_radius(pts, centers.select("set_id", "center_rank", "x", "y"), SET, PLANAR)
    return pts, centers, radius


def _labels_with_radius(pts: DataFrame, radius: DataFrame) -> tuple[DataFrame, DataFrame]:
    learned = (
        pts.drop("dist_threshold")
        .join(radius.where(F.col("radius") > 0), SET)
        .withColumn("dist_threshold", F.col("radius"))
    )
    cells = grid.assign_cells(learned)
    labelled = grid.labelled_cells(cells, SET, "min_neighbors")
    return cells, labelled


def auto_radius_point_labels(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Grid class of every point with D set to its set's coreset k-center radius; written as a table."""
    pts, _, radius = _auto_radius(spark, tables_dir)
    cells, labelled = _labels_with_radius(pts, radius)
    labels = grid.label_points(cells, labelled, ["set_id", "min_neighbors"]).select(
        "set_id", "point_id", "cell_i", "cell_j", "n3", "n7", "label"
    )
    return write_table(labels, "auto_radius_point_labels", out)


def auto_radius_outlier_report(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Per set: points, learned radius and grid outlier counts with D = radius.

    The report and the final centers it was learned from are written side by
    side (``<out>/report`` and ``<out>/centers``). Counts are null when the
    radius is 0, since no grid exists then.
    """
    pts, centers, radius = _auto_radius(spark, tables_dir)
    _, labelled = _labels_with_radius(pts, radius)
    totals = grid.label_totals(labelled, SET)
    n_points = pts.groupBy("set_id").agg(F.count(F.lit(1)).alias("n_points"))
    report = n_points.join(radius, SET).join(totals, SET, "left").select(
        "set_id", "n_points", "radius",
        F.when(F.col("radius") > 0, F.coalesce("sure_outliers", F.lit(0))).cast("long").alias("sure_outliers"),
        F.when(F.col("radius") > 0, F.coalesce("uncertain_points", F.lit(0))).cast("long").alias("uncertain_points"),
    )
    base = out or run_folder(spark, "auto_radius_outlier_report")
    write_table(centers.select("set_id", "center_rank", "point_id", "x", "y"), "centers", f"{base}/centers")
    return write_table(report, "report", f"{base}/report")


# ---------------------------------------------------------------- vector sets


def vector_quality(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Per vector set: rows, ids, and ids that are null, of the wrong length or non-finite."""
    point_sets = read_table(spark, tables_dir, "point_sets")
    vectors = read_table(spark, tables_dir, "vectors")
    sets = point_sets.where(F.col("dim") > 2).select("set_id")
    n_rows = vectors.groupBy("set_id").agg(F.count(F.lit(1)).alias("n_rows"))
    rows = vector_rows(vectors, point_sets)

    def ids(problem):
        return F.count(F.when(F.col("problem") == problem, F.lit(1)))

    per_id = rows.groupBy("set_id").agg(
        F.count(F.lit(1)).alias("n_ids"),
        ids("null").alias("null_ids"),
        ids("wrong_length").alias("wrong_length_ids"),
        ids("nonfinite").alias("nonfinite_ids"),
        F.count(F.when(F.col("problem").isNull(), F.lit(1))).alias("n_vectors"),
    )
    cols = ["n_rows", "n_ids", "null_ids", "wrong_length_ids", "nonfinite_ids", "n_vectors"]
    joined = sets.join(n_rows, SET, "left").join(per_id, SET, "left")
    table = joined.select("set_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])
    return write_table(table, "vector_quality", out)


def vector_farthest_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """K traversal centers per vector set over all its vectors, with the radius after each."""
    centers = farthest_first(_vectors(spark, tables_dir), VECTOR_KEYS, ["vec_id"], VECTOR, "k_centers",
                             with_radius=True)
    return centers.select("set_id", "center_rank", "vec_id", "radius_after")


def vector_kcenter_centers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final coreset centers per vector set, with their coordinates."""
    centers = _final_centers(_vectors(spark, tables_dir), VECTOR_KEYS, "vec_id", VECTOR)
    return centers.select("set_id", "center_rank", "vec_id", "vec")


def _vector_nearest(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    vecs = _vectors(spark, tables_dir)
    centers = _final_centers(vecs, VECTOR_KEYS, "vec_id", VECTOR)
    return nearest(vecs, centers.select("set_id", "center_rank", "vec"), SET, VECTOR), centers, vecs


def vector_nearest_center(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable vector's nearest final center and its distance."""
    assigned, _, _ = _vector_nearest(spark, tables_dir)
    return assigned.select("set_id", "vec_id", "center_rank", "dist")


def vector_kcenter_report(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Per vector set: usable vectors, centers chosen and coreset radius; written as a table."""
    assigned, centers, _ = _vector_nearest(spark, tables_dir)
    per_set = assigned.groupBy("set_id").agg(F.count(F.lit(1)).alias("n_vectors"), F.max("dist").alias("radius"))
    n_centers = centers.groupBy("set_id").agg(F.count(F.lit(1)).alias("n_centers"))
    report = per_set.join(n_centers, SET).select("set_id", "n_vectors", "n_centers", "radius")
    return write_table(report, "vector_kcenter_report", out)


def vector_auto_radius_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vectors with at most M vectors of their set within D, where D is the set's k-center radius.

    The shard coresets that the radius comes from also serve as pivots of the search.
    """
    point_sets = read_table(spark, tables_dir, "point_sets")
    vecs = _vectors(spark, tables_dir)
    centers, cores = coreset_centers(vecs, VECTOR_KEYS, "vec_id", ["vec_id"], VECTOR, "k_centers", "shards")
    radius = group_radius(vecs, centers.select("set_id", "center_rank", "vec"), SET, VECTOR)
    settings = radius.withColumnRenamed("radius", "dist_threshold").join(
        point_sets.select("set_id", F.col("min_neighbors").cast("long").alias("min_neighbors")), SET
    ).checkpoint()
    keys = ["set_id", "dist_threshold", "min_neighbors"]
    numbered = (F.col("shard") * F.col("k_centers") + F.col("center_rank")).cast("int")
    pivots = cores.select("set_id", numbered.alias("center_rank"), "vec").join(settings, SET)
    return vector_outliers(vecs.select("set_id", "vec_id", "vec").join(bounded_broadcast(settings), SET), pivots, keys,
                           "vec_id", "min_neighbors").select("set_id", "vec_id", "neighbors")
