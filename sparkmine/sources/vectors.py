"""Usable vectors of the vector sets and of embedding tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmine.sources.catalog import bounded_broadcast, vector_sets


def all_finite(vec: Column) -> Column:
    """True when no element of a double array is NaN or infinite."""
    return F.forall(vec, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))))


def vector_rows(vectors: DataFrame, point_sets: DataFrame) -> DataFrame:
    """One row per vector id of a vector set, with its set's settings and a validity class.

    ``problem`` is null for a usable vector, else ``null``, ``wrong_length`` or
    ``nonfinite``. Repeated rows of an id are copies, so one is kept.
    """
    sets = vector_sets(point_sets)
    vec = F.col("vec").cast("array<double>")
    rows = vectors.select("set_id", "vec_id", vec.alias("vec")).dropDuplicates(["vec_id"])
    rows = rows.join(bounded_broadcast(sets), "set_id")
    problem = (
        F.when(F.col("vec").isNull(), F.lit("null"))
        .when(F.size("vec") != F.col("dim"), F.lit("wrong_length"))
        .when(~all_finite(F.col("vec")), F.lit("nonfinite"))
    )
    return rows.withColumn("problem", problem)


def usable_vectors(vectors: DataFrame, point_sets: DataFrame) -> DataFrame:
    """Vectors that are non-null, of their set's dimension and all finite."""
    return vector_rows(vectors, point_sets).where(F.col("problem").isNull()).drop("problem")


def embedding_vectors(embeddings: DataFrame, dim: int) -> DataFrame:
    """Embedding rows as ``vec_id, vec`` doubles, keeping finite vectors of length ``dim``."""
    vec = F.col("embedding").cast("array<double>")
    return (
        embeddings.select("vec_id", vec.alias("vec"))
        .where(F.col("vec").isNotNull() & (F.size("vec") == dim) & all_finite(F.col("vec")))
    )
