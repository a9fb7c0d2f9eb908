"""Exact distance outliers among vectors of any dimension, through a pivot index.

A grid does not carry over to many dimensions, but the triangle inequality does.
Every vector belongs to the ring of its nearest pivot that its distance falls in.
For a vector ``v`` at distance ``g`` from a pivot, a ring between ``lo`` and ``hi``
around that pivot lies wholly within D if ``g + hi <= D`` and wholly beyond it if
``g - hi > D`` or ``lo - g > D``. Three steps, each on what the one before left:

1. rings around a vector's own pivot that are sure to be within D settle most
   vectors without a single distance;
2. the distances to the other pivots settle whole rings of theirs;
3. only rings that straddle D are compared vector by vector.

A vector with more than M neighbours sure is dropped at once, so the work goes to
the sparse ones. Equal vectors are handled once, with a weight. Pivots may be any
vectors, but results come fastest if none is far from all of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmine.functions.geometry import vector_distance
from sparkmine.operators.farthest_first import VECTOR, nearest_center
from sparkmine.session import checkpoint_root
from sparkmine.sources.catalog import bounded_broadcast

# Rings per threshold D around a pivot.
RINGS = 16
# Rings with more vectors than this are dealt to several tasks.
RING_PART = 20_000
# Bounds from sums of rounded distances are trusted only this far from D.
SLACK = 1e-9


def _surely_within(bound: Column, d: str) -> Column:
    return bound <= F.col(d) * (1 - SLACK)


def _surely_beyond(bound: Column, d: str) -> Column:
    return bound > F.col(d) * (1 + SLACK)


def vector_outliers(
    vectors: DataFrame, pivots: DataFrame, keys: Sequence[str], ident: str, at_most: str, d: str = "dist_threshold"
) -> DataFrame:
    """Vectors with at most ``at_most`` vectors of their group within D: ``keys, ident, neighbors``.

    ``vectors`` has ``keys`` (which include ``d`` and ``at_most``), ``ident`` and
    ``vec``, usable vectors of one length per group. ``pivots`` has ``keys``,
    ``center_rank`` and ``vec``, a bounded number per group. A vector counts
    itself. With D = 0 only equal vectors are neighbours.
    """
    keys = list(keys)
    ring, place = [*keys, "pivot", "ring"], [*keys, "vec"]
    checkpoint_root(vectors.sparkSession)
    distinct = vectors.groupBy(*place).agg(F.count(F.lit(1)).alias("w"))
    width = F.col(d) / RINGS
    homes = (
        nearest_center(distinct, pivots, keys, VECTOR)
        .withColumnsRenamed({"center_rank": "pivot", "dist": "pivot_dist"})
        .withColumn("ring", F.when(width > 0, F.floor(F.col("pivot_dist") / width)).otherwise(0).cast("long"))
        .checkpoint()
    )
    rings = homes.groupBy(*ring).agg(
        F.sum("w").alias("size"), F.min("pivot_dist").alias("lo"), F.max("pivot_dist").alias("hi"),
        F.ceil(F.count(F.lit(1)) / RING_PART).cast("int").alias("parts"),
    ).checkpoint()

    inner = rings.select(*keys, "pivot", F.col("hi").alias("inner_hi"), F.col("size").alias("inner_size"))
    clear = (
        rings.join(inner, [*keys, "pivot"]).where(_surely_within(F.col("hi") + F.col("inner_hi"), d))
        .groupBy(*ring).agg(F.sum("inner_size").alias("sure")).where(F.col("sure") > F.col(at_most))
    )
    sparse = homes.where(F.col("w") <= F.col(at_most)).join(clear.select(*ring), ring, "left_anti").select(*place, "w")

    # Each remaining vector against the rings of every pivot: at most pivots x rings rows a vector.
    to_pivots = sparse.join(
        bounded_broadcast(pivots.select(*keys, F.col("center_rank").alias("pivot"), F.col("vec").alias("_pivot"))), keys
    ).select(*place, "pivot", vector_distance("vec", "_pivot").alias("v_g"))
    nearby = to_pivots.join(bounded_broadcast(rings), [*keys, "pivot"]).where(
        ~_surely_beyond(F.greatest(F.col("v_g") - F.col("hi"), F.col("lo") - F.col("v_g")), d)
    ).withColumn("within", _surely_within(F.col("v_g") + F.col("hi"), d))
    open_rings = F.collect_list(F.when(~F.col("within"), F.struct("pivot", "ring", "parts")))
    probes = nearby.groupBy(*place).agg(
        F.coalesce(F.sum(F.when(F.col("within"), F.col("size"))), F.lit(0)).alias("sure"), open_rings.alias("open")
    ).where(F.col("sure") <= F.col(at_most)).checkpoint()

    dealt = homes.join(bounded_broadcast(rings.select(*ring, "parts")), ring).select(
        *ring, F.pmod(F.xxhash64("vec"), F.col("parts")).cast("int").alias("part"), F.col("vec").alias("other"),
        F.col("w").alias("c"),
    )
    compared = (
        probes.select(*place, F.inline("open"))
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
        .join(dealt, [*ring, "part"])
        .where(vector_distance("vec", "other") <= F.col(d))
        .select(*place, "c")
    )
    counted = (
        probes.select(*place, F.col("sure").alias("c")).unionByName(compared)
        .groupBy(*place).agg(F.sum("c").cast("long").alias("neighbors")).where(F.col("neighbors") <= F.col(at_most))
    )
    return vectors.select(*place, ident).join(counted, place).select(*keys, ident, "neighbors")
