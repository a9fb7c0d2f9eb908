"""k-center clustering: farthest-first against a plain Python traversal and known answers."""

from __future__ import annotations

import math
import os
import random

import pytest
from pyspark.sql import functions as F

from sparkmine.operators import farthest_first as farthest_first_module
from sparkmine.operators.farthest_first import (
    PLANAR,
    VECTOR,
    farthest_first,
    farthest_first_small,
    group_radius,
    kcenter_centers,
    kcenter_coresets,
    nearest_center,
)
from sparkmine.plans import events, kcenter
from sparkmine.plans.outliers import exact_outliers
from sparkmine.sources.points import usable_points
from sparkmine.sources.vectors import usable_vectors


def brute_traversal(points, k):
    """points: list of (id, coords); returns chosen ids and radius after each."""
    points = sorted(points)

    def dist(a, b):
        acc = 0.0
        for p, q in zip(a, b):
            acc = acc + (p - q) * (p - q)
        return math.sqrt(acc)

    chosen = [0]
    nearest = [dist(c, points[0][1]) for _, c in points]
    radii = []
    while True:
        far = max(range(len(points)), key=lambda i: (nearest[i], -i))
        radii.append(nearest[far])
        if len(chosen) >= k or nearest[far] == 0.0:
            return [points[i][0] for i in chosen], radii
        chosen.append(far)
        nearest = [min(n, dist(c, points[far][1])) for n, (_, c) in zip(nearest, points)]


# Small made-up point sets: duplicates of one coordinate under distinct ids,
# exact distance ties, negative coordinates and a set smaller than K.
def _made_up_sets():
    rng = random.Random(7)
    sets = {
        1: [(i, (float(rng.randint(-5, 5)), float(rng.randint(-5, 5)))) for i in range(40)],
        2: [(10, (0.0, 0.0)), (11, (0.0, 0.0)), (12, (3.0, 4.0)), (13, (-3.0, -4.0)), (14, (4.0, 3.0))],
        3: [(20, (1.0, 1.0)), (21, (1.0, 1.0))],
        4: [(30 + i, (rng.uniform(-100, 100), rng.uniform(-1, 1))) for i in range(60)],
    }
    return sets


@pytest.fixture(scope="module")
def planar(spark):
    rows = [(s, pid, x, y) for s, pts in _made_up_sets().items() for pid, (x, y) in pts]
    return spark.createDataFrame(rows, "set_id long, point_id long, x double, y double")


@pytest.mark.parametrize("k", [1, 3, 7])
def test_distributed_traversal_matches_brute_force(spark, planar, k):
    got = farthest_first(planar, ["set_id"], ["point_id"], PLANAR, k, with_radius=True).collect()
    for set_id, pts in _made_up_sets().items():
        ids, radii = brute_traversal(pts, k)
        mine = sorted((r.center_rank, r.point_id, r.radius_after) for r in got if r.set_id == set_id)
        assert [m[1] for m in mine] == ids
        assert [m[2] for m in mine] == radii[: len(ids)]


@pytest.mark.parametrize("k", [1, 4, 9])
def test_grouped_traversal_matches_distributed(spark, planar, k):
    a = farthest_first(planar, ["set_id"], ["point_id"], PLANAR, k, with_radius=True)
    b = farthest_first_small(planar, ["set_id"], ["point_id"], PLANAR, k)
    cols = ["set_id", "center_rank", "point_id", "radius_after"]
    assert sorted(map(tuple, a.select(cols).collect())) == sorted(map(tuple, b.select(cols).collect()))


@pytest.mark.parametrize("every", [1, 3])
def test_distances_stored_between_steps_change_nothing(spark, planar, monkeypatch, every):
    monkeypatch.setattr(farthest_first_module, "CHECKPOINT_EVERY", every)
    got = farthest_first(planar, ["set_id"], ["point_id"], PLANAR, 7, with_radius=True).collect()
    for set_id, pts in _made_up_sets().items():
        ids, radii = brute_traversal(pts, 7)
        mine = sorted((r.center_rank, r.point_id, r.radius_after) for r in got if r.set_id == set_id)
        assert [m[1:] for m in mine] == list(zip(ids, radii))


def test_a_traversal_step_only_reads_the_points(spark, planar):
    # Two jobs a step (the farthest points of each partition, then those of each group) and one to cache the points.
    spark.sparkContext.setJobGroup("traversal_jobs", "one traversal")
    try:
        farthest_first(planar, ["set_id"], ["point_id"], PLANAR, 7)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("traversal_jobs")) < 3 * 7


def test_vectors_match_brute_force(spark):
    rng = random.Random(3)
    pts = [(i, [rng.gauss(0, 1) for _ in range(16)]) for i in range(50)]
    df = spark.createDataFrame([(0, i, v) for i, v in pts], "g long, vec_id long, vec array<double>")
    got = farthest_first(df, ["g"], ["vec_id"], VECTOR, 6, with_radius=True).orderBy("center_rank").collect()
    ids, radii = brute_traversal([(i, tuple(v)) for i, v in pts], 6)
    assert [r.vec_id for r in got] == ids
    assert [r.radius_after for r in got] == radii


def test_one_shard_equals_full_traversal(spark, planar):
    full = farthest_first(planar, ["set_id"], ["point_id"], PLANAR, 5)
    final, _ = kcenter_centers(planar, ["set_id"], "point_id", ["point_id"], PLANAR, 5, 1)
    cols = ["set_id", "center_rank", "point_id"]
    assert sorted(map(tuple, full.select(cols).collect())) == sorted(map(tuple, final.select(cols).collect()))


def test_nearest_center_ties_to_smaller_rank(spark):
    # Made-up: the point (0, 0) is equally far from both centers.
    pts = spark.createDataFrame([(0, 1, 0.0, 0.0)], "g long, point_id long, x double, y double")
    centers = spark.createDataFrame([(0, 0, 1.0, 0.0), (0, 1, -1.0, 0.0)], "g long, center_rank int, x double, y double")
    row = nearest_center(pts, centers, ["g"], PLANAR).collect()[0]
    assert (row.center_rank, row.dist) == (0, 1.0)


def test_points_meet_their_group_s_centers_only(spark):
    pts = spark.createDataFrame([(g, i, float(i), 0.0) for i in range(40) for g in (2, 0, 1)], "g long, point_id long, x double, y double")
    centers = spark.createDataFrame([(0, 0, 0.0, 0.0), (0, 1, 39.0, 0.0), (2, 0, 10.0, 0.0)], "g long, center_rank int, x double, y double")
    assigned = nearest_center(pts, centers, ["g"], PLANAR)
    assert "Join" not in assigned._jdf.queryExecution().toString()
    got = sorted((r.g, r.point_id, r.center_rank, r.dist) for r in assigned.collect())
    assert got == [(0, i, int(i > 19), float(min(i, 39 - i))) for i in range(40)] + [(2, i, 0, abs(i - 10.0)) for i in range(40)]


def test_tiny_points_answers(spark):
    # A made-up set covering a dense cell, negative coordinates, an exact-D pair and duplicates.
    rows = [(0, 0.5, 0.5), (1, 1.0, 0.5), (2, 0.5, 1.0), (3, 1.0, 1.0), (4, -0.5, -0.5), (5, 4.5, 0.5),
            (6, 6.5, 6.5), (7, 20.0, 20.0), (8, 23.0, 24.0), (9, -30.0, 10.0), (10, 40.0, -5.0), (11, 40.0, -5.0)]
    pts = spark.createDataFrame([(0, *r) for r in rows], "g long, point_id long, x double, y double")
    final, cores = kcenter_centers(pts, ["g"], "point_id", ["point_id"], PLANAR, 3, 2)
    shards = {}
    for r in cores.collect():
        shards.setdefault(r.shard, []).append((r.center_rank, r.point_id))
    assert [p for _, p in sorted(shards[0])] == [0, 10, 8]
    assert [p for _, p in sorted(shards[1])] == [1, 11, 9]
    assert [r.point_id for r in final.orderBy("center_rank").collect()] == [0, 10, 8]
    radius = group_radius(pts, final.select("g", "center_rank", "x", "y"), ["g"], PLANAR).collect()[0].radius
    assert radius == 31.945265689926575


def test_event_centers_at_sf001(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    pts = events._points(spark, tables, d=None, m=events.AUTO_M)
    full = farthest_first(pts, events.ALL, events.POINT_ORDER, PLANAR, 8)
    assert [r.event_id for r in full.orderBy("center_rank").collect()] == [0, 9480, 6261, 6065, 2485, 5465, 4662, 5225]
    final, _ = kcenter_centers(pts, events.ALL, "event_id", events.POINT_ORDER, PLANAR, 8, 4)
    assert [r.event_id for r in final.orderBy("center_rank").collect()] == [0, 9480, 2576, 2692, 8621, 6382, 6086, 4100]
    row = events.events_auto_radius_outliers(spark, tables).collect()[0]
    assert (round(row.radius, 6), row.sure_outliers, row.uncertain_points) == (81.489621, 1, 5)


def test_embedding_centers_at_sf001(spark, data_root):
    rows = events.embeddings_kcenter(spark, os.path.join(data_root, "sf0.01")).orderBy("center_rank").collect()
    assert [r.vec_id for r in rows] == [0, 188, 192, 212, 12, 256, 422, 448]
    assert rows[0].radius == 1.4185856705843345


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_set_reports_are_consistent(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    radius = {r.set_id: r.radius for r in kcenter.kcenter_radius(spark, tables).collect()}
    top = {r.set_id: r.dist for r in kcenter.farthest_from_centers(spark, tables).where("rank = 1").collect()}
    assert radius == top
    curve = kcenter.fft_radius_curve(spark, tables).collect()
    by_set = {}
    for r in curve:
        by_set.setdefault(r.set_id, []).append((r.k, r.radius))
    for values in by_set.values():
        radii = [v for _, v in sorted(values)]
        assert all(a >= b for a, b in zip(radii, radii[1:]))
    profile = kcenter.cluster_profile(spark, tables)
    counts = profile.groupBy("set_id").agg(F.sum("n_points").alias("n")).collect()
    points = {r.set_id: r.n_points for r in kcenter.kcenter_radius(spark, tables).join(
        kcenter._points(spark, tables).groupBy("set_id").agg(F.count("*").alias("n_points")), "set_id").collect()}
    assert {r.set_id: r.n for r in counts} == points


def test_coresets_are_sharded_by_id(spark, planar):
    cores = kcenter_coresets(planar, ["set_id"], "point_id", ["point_id"], PLANAR, 3, 4)
    assert cores.where(F.pmod("point_id", F.lit(4)) != F.col("shard")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_vector_auto_radius_outliers(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    radius = {r.set_id: r.radius for r in kcenter.vector_kcenter_report(spark, tables).collect()}
    settings = spark.read.parquet(f"{tables}/point_sets.parquet").collect()
    at_most = {r.set_id: r.min_neighbors for r in settings}
    vectors = usable_vectors(spark.read.parquet(f"{tables}/vectors.parquet"), spark.read.parquet(f"{tables}/point_sets.parquet"))
    sets = {}
    for r in vectors.collect():
        sets.setdefault(r.set_id, []).append((r.vec_id, r.vec))

    def distance(a, b):
        acc = 0.0
        for p, q in zip(a, b):
            acc = acc + (p - q) * (p - q)
        return math.sqrt(acc)

    expected = set()
    for set_id, members in sets.items():
        for vec_id, vec in members:
            near = sum(distance(vec, other) <= radius[set_id] for _, other in members)
            if near <= at_most[set_id]:
                expected.add((set_id, vec_id, near))
    assert {tuple(r) for r in kcenter.vector_auto_radius_outliers(spark, tables).collect()} == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_outliers_take_no_part_in_clusters(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    outliers = {(r.set_id, r.point_id) for r in exact_outliers(spark, tables).collect()}
    sets = {r.set_id: r for r in spark.read.parquet(f"{tables}/point_sets.parquet").collect() if r.dist_threshold}
    clean = {}
    for r in usable_points(spark.read.parquet(f"{tables}/points.parquet")).collect():
        if r.set_id in sets and (r.set_id, r.point_id) not in outliers:
            clean.setdefault(r.set_id, {})[r.point_id] = (r.x, r.y)
    expected = {(set_id, point_id): (True, None, None) for set_id, point_id in outliers}
    for set_id, points in clean.items():
        k, shards = sets[set_id].k_centers, sets[set_id].shards
        core = []
        for shard in range(shards):
            if members := [(i, c) for i, c in points.items() if i % shards == shard]:
                core += brute_traversal(members, k)[0]
        centers, _ = brute_traversal([(i, points[i]) for i in core], k)
        for i, (x, y) in points.items():
            gaps = [(math.sqrt((x - cx) * (x - cx) + (y - cy) * (y - cy)), n) for n, (cx, cy) in enumerate(points[c] for c in centers)]
            dist, nearest_rank = min(gaps)
            expected[set_id, i] = (False, centers[nearest_rank], dist)
    found = kcenter.cluster_clean_points(spark, tables).collect()
    assert len(found) == len(expected)
    assert {(r.set_id, r.point_id): (r.is_outlier, r.center_id, r.dist) for r in found} == expected
