"""Neighbour searches against brute force on small made-up points, far-out ones included."""

from __future__ import annotations

import datetime
import math
import random

import pytest
from pyspark.sql import functions as F

from sparkmine.operators import neighbors
from sparkmine.operators.metric_outliers import vector_outliers
from sparkmine.operators.neighbors import coordinate_weights, distance_pairs, far_matches, on_grid, point_neighbor_counts

D = 1.0


def _distance(a, b):
    return math.sqrt((a[0] - b[0]) * (a[0] - b[0]) + (a[1] - b[1]) * (a[1] - b[1]))


@pytest.fixture(scope="module")
def places():
    """A cluster, and points around the distances where the grid changes its strips."""
    rng = random.Random(3)
    found = [(rng.gauss(0, 1), rng.gauss(0, 1)) for _ in range(60)]
    side = D / (2 * math.sqrt(2))
    for base in (2.0**46 * side, 2.0**46 * side + 2.0**20, 2.0**60 * side, 1e15, -1e15, 1e300):
        for _ in range(6):
            found.append((base + rng.uniform(-2, 2), rng.uniform(-1, 1)))
            found.append((rng.uniform(-1, 1), base + rng.uniform(-2, 2)))
        found.append((base, base))
    return found + found[:5]


@pytest.fixture(scope="module")
def table(spark, places):
    rows = [(i, x, y, D, 2) for i, (x, y) in enumerate(places)]
    return spark.createDataFrame(rows, "id long, x double, y double, dist_threshold double, m long").repartition(4).cache()


def test_far_out_points_find_their_neighbours(table, places):
    expected = {i: sum(_distance(p, q) <= D for q in places) for i, p in enumerate(places)}
    got = point_neighbor_counts(table, ["dist_threshold"])
    assert {r["id"]: r.neighbors for r in got.collect()} == expected
    pairs = {(r.id_a, r.id_b) for r in distance_pairs(table, ["dist_threshold"], "id").collect()}
    assert pairs == {(i, j) for i, p in enumerate(places) for j in range(i + 1, len(places)) if _distance(p, places[j]) <= D}


def test_ordinary_points_take_no_part_in_the_far_out_join(table):
    spots = on_grid(table, "dist_threshold")
    met = far_matches(spots, spots, ["dist_threshold"], "dist_threshold")
    assert met.count() > 0
    assert met.where("(abs(x) < 1e6 and abs(y) < 1e6) or (abs(t_x) < 1e6 and abs(t_y) < 1e6)").count() == 0


@pytest.mark.parametrize("threshold", [0.0, 0.8, 2.5])
def test_vector_outliers_equal_all_pairs(spark, threshold):
    rng = random.Random(5)
    vecs = [[rng.gauss(c, 0.3) for _ in range(5)] for c in (0, 4) for _ in range(60)]
    vecs += [[rng.uniform(-9, 9) for _ in range(5)] for _ in range(15)] + [vecs[0]] * 4 + [[50.0] * 5] * 3
    keys = ["set_id", "dist_threshold", "m"]
    table = spark.createDataFrame(
        [(1, threshold, 3, i, v) for i, v in enumerate(vecs)], "set_id long, dist_threshold double, m long, id long, vec array<double>"
    )
    pivots = table.where("id in (0, 60, 125)").select(*keys, F.col("id").cast("int").alias("center_rank"), "vec")
    got = {r["id"]: r.neighbors for r in vector_outliers(table, pivots, keys, "id", "m").collect()}
    counts = {i: sum(math.dist(v, w) <= threshold for w in vecs) for i, v in enumerate(vecs)}
    assert got == {i: n for i, n in counts.items() if n <= 3}
    assert vector_outliers(table.limit(0), pivots, keys, "id", "m").collect() == []


def test_pairs_of_cells_are_computed_once(spark):
    points = spark.createDataFrame([(i, i / 7, i % 5 / 3, D) for i in range(50)], "id long, x double, y double, d double")
    counts = point_neighbor_counts(points, ["d"], "d")
    assert "inline(" not in counts._jdf.queryExecution().optimizedPlan().toString()
    assert counts.count() == 50


def test_every_point_is_counted_when_cells_are_tested_in_pieces(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "PIECE", 3)
    pick = random.Random(8)
    rows = [(1, 2.5, i, pick.randrange(16) / 2, pick.randrange(16) / 2) for i in range(200)]
    points = spark.createDataFrame(rows, "set_id long, dist_threshold double, point_id long, x double, y double")
    found = {r.point_id: r.neighbors for r in point_neighbor_counts(points, ["set_id", "dist_threshold"]).collect()}
    assert found == {i: sum(math.sqrt((x - p) ** 2 + (y - q) ** 2) <= 2.5 for *_, p, q in rows) for _, _, i, x, y in rows}
