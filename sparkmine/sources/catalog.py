"""The catalogue of point sets and vector sets and their job settings.

The catalogue is a small dimension table (one row per set). Operators join it
to the facts with :func:`bounded_broadcast`, which broadcasts only after
checking rows and bytes and otherwise leaves the join to the planner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest table that is broadcast by hint; larger ones are left to the planner
# (sort-merge join, or a runtime broadcast chosen by adaptive execution). Rows are
# bounded too, as each costs the broadcast table more than its own bytes.
MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 64 << 20


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Hint a broadcast for ``df`` only when it has at most ``max_rows`` rows and, written
    as JSON values, at most ``max_bytes`` bytes."""
    values = df.toDF(*(f"{i}" for i in range(len(df.columns))))
    n, size = values.agg(F.count("*"), F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()
    return F.broadcast(df) if n <= max_rows and (size or 0) <= max_bytes else df


def planar_sets(point_sets: DataFrame) -> DataFrame:
    """2-D sets with their outlier and k-center settings."""
    return point_sets.where(F.col("dim") == 2).select(
        "set_id",
        F.col("dist_threshold").cast("double").alias("dist_threshold"),
        F.col("min_neighbors").cast("long").alias("min_neighbors"),
        F.col("k_centers").cast("int").alias("k_centers"),
        F.col("shards").cast("int").alias("shards"),
    )


def vector_sets(point_sets: DataFrame) -> DataFrame:
    """Vector sets (more than two coordinates) with their k-center settings."""
    return point_sets.where(F.col("dim") > 2).select(
        "set_id",
        F.col("dim").cast("int").alias("dim"),
        F.col("k_centers").cast("int").alias("k_centers"),
        F.col("shards").cast("int").alias("shards"),
    )
