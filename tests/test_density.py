"""Density clusters against a plain search over all pairs."""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkmine.operators import neighbors
from sparkmine.plans import outliers

KEYS = ["dist_threshold", "m"]


def clusters_by_all_pairs(ids, x, y, d, m):
    """``{id: (is_outlier, cluster)}`` from the full distance matrix."""
    order = np.argsort(ids)
    ids, x, y = np.asarray(ids)[order], np.asarray(x)[order], np.asarray(y)[order]
    with np.errstate(over="ignore"):
        dx, dy = x[:, None] - x[None, :], y[:, None] - y[None, :]
        dist = np.sqrt(dx * dx + dy * dy)
    near = dist <= d
    outlier = near.sum(axis=1) <= m
    cluster = [None] * len(ids)
    for start in np.flatnonzero(~outlier):
        if cluster[start] is None:
            waiting = [start]
            cluster[start] = int(ids[start])
            while waiting:
                for other in np.flatnonzero(near[waiting.pop()] & ~outlier):
                    if cluster[other] is None:
                        cluster[other] = int(ids[start])
                        waiting.append(other)
    core = list(cluster)
    for i in np.flatnonzero(outlier):
        around = [(dist[i, j], j) for j in np.flatnonzero(near[i] & ~outlier)]
        cluster[i] = core[min(around)[1]] if around else None
    return {int(p): (bool(o), c) for p, o, c in zip(ids, outlier, cluster)}


@pytest.fixture(scope="module")
def shapes():
    """Two rings, one inside the other, a long chain, close pairs, repeated places and far-out groups."""
    rng = random.Random(11)
    found = []
    for radius in (3.0, 6.0):
        found += [(radius * math.cos(a), radius * math.sin(a)) for a in np.linspace(0, 6.28, 60)]
    found += [(10 + 0.9 * i, 0.5 * (i % 2)) for i in range(40)]
    found += [(rng.gauss(-20, 0.5), rng.gauss(0, 0.5)) for _ in range(60)]
    found += [(rng.uniform(-30, 30), rng.uniform(-30, 30)) for _ in range(150)]
    found += [(0.0, 0.0)] * 5 + [(-0.0, 1.0)] + [(1e15 + i, 0.5) for i in range(6)] + [(1e300, 1e300)] * 4 + [(1e300, -1e300)]
    rng.shuffle(found)
    return found


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_report_equals_all_pairs(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    got = outliers.density_clusters(spark, tables).collect()
    points = outliers._points(spark, tables).where(F.col("dist_threshold") > 0).toPandas()
    assert len(got) == len(points)
    for set_id, part in points.groupby("set_id"):
        expected = clusters_by_all_pairs(part.point_id, part.x, part.y, part.dist_threshold.iloc[0], part.min_neighbors.iloc[0])
        assert {r.point_id: (r.is_outlier, r.cluster_id) for r in got if r.set_id == set_id} == expected
