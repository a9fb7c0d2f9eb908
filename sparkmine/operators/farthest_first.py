"""k-center clustering by farthest-first traversal (Gonzalez, 1985).

Start at the smallest id; then repeatedly add the point farthest from its
nearest chosen center, ties to the smallest id, until K centers are chosen or
every point is at distance 0. The radius after k centers is the largest
nearest-center distance, which the traversal finds anyway while looking for
the next center.

Two implementations share these rules:

* :func:`farthest_first` runs on arbitrarily large groups. Each step is one
  distributed aggregation: every task finds the farthest point of each group in
  its share of the points, and a ``min`` over ``(-distance, id)`` of those picks the
  next center. One row per group and step reaches the driver, so groups may be as
  large as the cluster allows and a group holding a third of the data costs nothing
  extra.
* :func:`farthest_first_small` runs the traversal in NumPy inside
  ``applyInPandas``, for groups whose size is bounded by construction, such as
  the union of shard coresets (at most K * L points).

Coresets (Malkomes et al., 2015): run the traversal with K on each shard, then
once more on the union of the shard centers; the result is within a constant
factor of the optimal radius and costs two traversals over small inputs after
the first pass.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmine.functions.geometry import col_
from sparkmine.session import checkpoint_root

# Nearest-center distances are stored (reliably) after this many steps. Until then they are
# computed again in each step, which costs less than moving them.
CHECKPOINT_EVERY = 32


@dataclass(frozen=True)
class Metric:
    """How coordinates are stored and how distances between them are computed."""

    coords: tuple[str, ...]

    def numpy_distances(self, data: list[np.ndarray], center: list) -> np.ndarray:
        """Distances from every row to one center, with the same operation order as Spark."""
        acc = None
        for axis, values in zip(self.axes(data), self.axes_center(center)):
            diff = axis - values
            acc = diff * diff if acc is None else acc + diff * diff
        if acc is None:
            return np.zeros(len(data[0]))
        return np.sqrt(acc)

    def arrays(self, rows: pa.RecordBatch) -> list[np.ndarray]:
        """The coordinates of one group's rows in the form that ``numpy_distances`` takes."""
        if self.coords == ("x", "y"):
            return [rows["x"].to_numpy(), rows["y"].to_numpy()]
        return [rows[self.coords[0]].flatten().to_numpy().reshape(rows.num_rows, -1)]

    def axes(self, data: list[np.ndarray]):
        if self.coords == ("x", "y"):
            return [data[0], data[1]]
        matrix = data[0]
        return [matrix[:, j] for j in range(matrix.shape[1])]

    def axes_center(self, center: list):
        if self.coords == ("x", "y"):
            return [center[0], center[1]]
        return list(center[0])


PLANAR = Metric(("x", "y"))
VECTOR = Metric(("vec",))


def _group_runs(batch: pa.RecordBatch, keys: list[str]) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """The runs of rows with equal ``keys``, each with these keys."""
    changes = np.zeros(max(batch.num_rows - 1, 0), bool)
    for c in keys:
        codes = batch[c].dictionary_encode(null_encoding="encode").indices.to_numpy()
        changes |= codes[1:] != codes[:-1]
    cuts = [0, *(np.flatnonzero(changes) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if a < b:
            yield tuple(batch[c][a].as_py() for c in keys), batch.slice(a, b - a)


def _nearest_distances(rows: pa.RecordBatch, payload: list[str], metric: Metric, centers: list[tuple]) -> np.ndarray:
    """The distances ``_d`` of one group's rows, with ``centers`` taken into account."""
    nearest = rows["_d"].to_numpy()
    if centers:
        data = metric.arrays(rows)
        for center in centers:
            at = dict(zip(payload, center))
            nearest = np.minimum(nearest, metric.numpy_distances(data, [at[c] for c in metric.coords]))
    return nearest


def _farthest(batches, keys, order, payload, metric, recent) -> Iterator[pa.RecordBatch]:
    """Per batch and group, the row farthest from its nearest center, ties to the smallest by ``order``."""
    for batch in batches:
        for group, rows in _group_runs(batch, keys):
            if recent is not None and group not in recent:
                continue
            nearest = _nearest_distances(rows, payload, metric, recent[group] if recent else [])
            ties = np.flatnonzero(~(nearest < nearest.max()))
            if len(ties) > 1:
                tied = pa.table([rows[c].take(pa.array(ties)) for c in order], order)
                ties = ties[pc.sort_indices(tied, [(c, "ascending") for c in order], null_placement="at_start").to_numpy()[:1]]
            far = rows.slice(int(ties[0]), 1)
            yield far.set_column(far.schema.get_field_index("_d"), "_d", pa.array(nearest[ties]))


def _with_distances(batches, keys, order, payload, metric, recent) -> Iterator[pa.RecordBatch]:
    """The rows of the groups in ``recent``, with distances to these centers taken into account."""
    for batch in batches:
        for group, rows in _group_runs(batch, keys):
            if group in recent:
                nearest = _nearest_distances(rows, payload, metric, recent[group])
                yield rows.set_column(rows.schema.get_field_index("_d"), "_d", pa.array(nearest))


def farthest_first(
    points: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    metric: Metric,
    k: int | str,
    with_radius: bool = False,
) -> DataFrame:
    """Farthest-first traversal within each group of ``keys``.

    ``order`` names the columns whose tuple is the point identity used for the
    start (smallest) and for ties. ``k`` is an int or the name of a column that
    holds each group's K. Returns ``keys, center_rank, order..., coords...`` and,
    with ``with_radius``, ``radius_after``: the radius once that center is added.

    The points are sorted by group within their partitions, so that a step handles each
    group's share of a batch with a few array operations. Every few steps the distances to
    the nearest center so far are stored in the session's checkpoint folder, and later steps
    only add newer centers.
    """
    spark = points.sparkSession
    keys, order = list(keys), list(order)
    payload = list(dict.fromkeys([*order, *metric.coords]))
    k_col = F.col(k) if isinstance(k, str) else F.lit(int(k))
    pts = points.select(*keys, *payload, k_col.alias("_k"))
    state = pts.withColumn("_d", F.lit(math.inf))
    state = (state.sortWithinPartitions(*keys) if keys else state).persist(StorageLevel.MEMORY_AND_DISK)
    member = T.StructType([f for f in pts.schema.fields if f.name in payload])
    groups: dict[tuple, dict] = {}

    def step(mapped, recent: dict[tuple, list[tuple]] | None) -> DataFrame:
        rows = state
        if recent and keys:
            rows = rows.where(F.col(keys[0]).isin(list({g[0] for g in recent})))
        return rows.mapInArrow(lambda batches: mapped(batches, keys, order, member.names, metric, recent), state.schema)

    try:
        recent: dict[tuple, list[tuple]] | None = None  # centers whose distances are not stored yet, by group
        while recent is None or recent:
            if recent and len(next(iter(recent.values()))) == CHECKPOINT_EVERY:
                checkpoint_root(spark)
                folded = step(_with_distances, recent).persist(StorageLevel.MEMORY_AND_DISK)
                reliable = folded.checkpoint(eager=True)
                folded.unpersist()
                state.unpersist()
                state = reliable.persist(StorageLevel.MEMORY_AND_DISK)
                recent = {g: [] for g in recent}
            far = F.min(F.struct((-F.col("_d")).alias("_neg"), *payload))
            found = step(_farthest, recent).groupBy(*keys).agg(far.alias("far"), F.first("_k").alias("_k")).collect()
            going = {}
            for row in found:
                if row["far"] is None:
                    continue
                g, (negative, *point) = tuple(row[c] for c in keys), row["far"]
                if recent is None:
                    if row["_k"] is None or row["_k"] < 1:
                        raise ValueError(f"K must be at least 1, got {row['_k']} for group {g}")
                    groups[g] = {"k": row["_k"], "centers": [], "radius": []}
                else:
                    groups[g]["radius"].append(-negative)
                s = groups[g]
                if len(s["centers"]) < s["k"] and negative < 0.0:
                    s["centers"].append(tuple(point))
                    if len(s["centers"]) < s["k"] or with_radius:
                        going[g] = [*(recent[g] if recent else []), tuple(point)]
            recent = going
    finally:
        state.unpersist()

    out_fields = (
        [f for f in pts.schema.fields if f.name in keys]
        + [T.StructField("center_rank", T.IntegerType(), False)]
        + list(member.fields)
    )
    rows = []
    for g, s in groups.items():
        for rank, center in enumerate(s["centers"]):
            row = (*g, rank, *center)
            if with_radius:
                row = (*row, s["radius"][rank] if rank < len(s["radius"]) else 0.0)
            rows.append(row)
    if with_radius:
        out_fields.append(T.StructField("radius_after", T.DoubleType(), False))
    return spark.createDataFrame(rows, T.StructType(out_fields))


def _traverse(frame: pd.DataFrame, order: list[str], metric: Metric, k: int) -> tuple[list[int], list[float]]:
    """Farthest-first over one sorted pandas group: chosen row positions and radius after each."""
    if metric.coords == ("x", "y"):
        data = [frame["x"].to_numpy(dtype=float), frame["y"].to_numpy(dtype=float)]
    else:
        data = [np.array([np.asarray(v, dtype=float) for v in frame[metric.coords[0]]])]

    def center_of(i: int) -> list:
        return [data[0][i], data[1][i]] if len(data) == 2 else [data[0][i]]
    chosen = [0]
    nearest = metric.numpy_distances(data, center_of(0))
    radii: list[float] = []
    while True:
        far = int(np.argmax(nearest))
        radii.append(float(nearest[far]))
        if len(chosen) >= k or nearest[far] == 0.0:
            return chosen, radii
        chosen.append(far)
        nearest = np.minimum(nearest, metric.numpy_distances(data, center_of(far)))


def farthest_first_small(
    points: DataFrame, keys: Sequence[str], order: Sequence[str], metric: Metric, k: int | str
) -> DataFrame:
    """Farthest-first per group in one Python task per group.

    Only for groups with a size bound known in advance (coresets). Same output
    as :func:`farthest_first` with ``with_radius=True``, where the radius is over
    the group's own points.
    """
    keys, order = list(keys), list(order)
    payload = list(dict.fromkeys([*order, *metric.coords]))
    k_col = F.col(k) if isinstance(k, str) else F.lit(int(k))
    pts = points.select(*keys, *payload, k_col.cast("int").alias("_k"))
    fields = {f.name: f for f in pts.schema.fields}
    out_schema = T.StructType(
        [fields[c] for c in keys]
        + [T.StructField("center_rank", T.IntegerType(), False)]
        + [fields[c] for c in payload]
        + [T.StructField("radius_after", T.DoubleType(), False)]
    )

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(order, kind="mergesort").reset_index(drop=True)
        k_value = int(frame["_k"].iloc[0])
        if k_value < 1:
            raise ValueError(f"K must be at least 1, got {k_value}")
        chosen, radii = _traverse(frame, order, metric, k_value)
        out = frame.iloc[chosen][[*keys, *payload]].reset_index(drop=True)
        out.insert(len(keys), "center_rank", np.arange(len(chosen), dtype="int32"))
        out["radius_after"] = radii[: len(chosen)]
        return out

    return pts.groupBy(*keys).applyInPandas(run, out_schema)


def nearest_center(points: DataFrame, centers: DataFrame, keys: Sequence[str], metric: Metric) -> DataFrame:
    """``points`` plus ``center_rank`` and ``dist`` of the nearest center (ties to the smaller rank).

    The centers (at most K per group) go to every task; the points are not shuffled. Points of
    groups without centers are left out.
    """
    keys = list(keys)
    known: dict[tuple, list[tuple]] = {}
    for row in centers.select(*keys, "center_rank", *metric.coords).collect():
        known.setdefault(tuple(row[c] for c in keys), []).append((row["center_rank"], [row[c] for c in metric.coords]))
    for group in known.values():
        group.sort(key=lambda center: center[0])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if keys:
                batch = batch.take(pc.sort_indices(batch, [(c, "ascending") for c in keys]))
            ranks, nearest, at = np.full(batch.num_rows, -1, np.int32), np.full(batch.num_rows, np.inf), 0
            for group, rows in _group_runs(batch, keys):
                here = slice(at, at := at + rows.num_rows)
                if group in known:
                    data = metric.arrays(rows)
                    ranks[here] = known[group][0][0]
                    for rank, center in known[group]:
                        distances = metric.numpy_distances(data, center)
                        closer = distances < nearest[here]
                        ranks[here][closer] = rank
                        nearest[here][closer] = distances[closer]
            found = pa.RecordBatch.from_arrays([*batch.columns, pa.array(ranks), pa.array(nearest)], [*batch.schema.names, "center_rank", "dist"])
            yield found.filter(pa.array(ranks >= 0))

    points = points.drop("center_rank", "dist")
    added = [T.StructField("center_rank", T.IntegerType()), T.StructField("dist", T.DoubleType())]
    return points.mapInArrow(assign, T.StructType([*points.schema.fields, *added]))


def kcenter_coresets(
    points: DataFrame, keys: Sequence[str], ident: str, order: Sequence[str], metric: Metric,
    k: int | str, shards: int | str,
) -> DataFrame:
    """Round one: the traversal with K inside every shard ``pmod(ident, L)`` of each group."""
    shard = F.pmod(F.col(ident), col_(shards) if isinstance(shards, str) else F.lit(int(shards))).cast("int")
    sharded = points.withColumn("shard", shard)
    return farthest_first(sharded, [*keys, "shard"], order, metric, k)


def kcenter_centers(
    points: DataFrame, keys: Sequence[str], ident: str, order: Sequence[str], metric: Metric,
    k: int | str, shards: int | str,
) -> tuple[DataFrame, DataFrame]:
    """Rounds one and two: (final centers, coresets). Final centers carry ``center_rank``.

    When ``k`` or ``shards`` name columns, those columns must be among ``keys``
    (they are constant within a group), so they travel with the coresets.
    """
    coresets = kcenter_coresets(points, keys, ident, order, metric, k, shards)
    union = coresets.drop("center_rank", "shard")
    final = farthest_first_small(union, keys, order, metric, k).drop("radius_after")
    return final, coresets


def group_radius(points: DataFrame, centers: DataFrame, keys: Sequence[str], metric: Metric) -> DataFrame:
    """Round three: ``keys, radius``, the largest distance from any point to its nearest center."""
    return nearest_center(points.select(*keys, *metric.coords), centers, keys, metric).groupBy(*keys).agg(F.max("dist").alias("radius"))
