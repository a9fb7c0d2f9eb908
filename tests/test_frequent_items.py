"""Frequent-item reports against reference SQL, plus checks of the approximate ones."""

from __future__ import annotations

import math
import os

import pytest

from sparkmine.plans import frequent_items as fi
from sparkmine.plans import frequent_items_sql as sql
from tests.oracle import assert_same, duckdb_result

CASES = [
    (fi.item_counts, sql.ITEM_COUNTS_SQL),
    (fi.frequent_items, sql.FREQUENT_ITEMS_SQL),
    (fi.reservoir_sample, sql.RESERVOIR_SAMPLE_SQL),
    (fi.reservoir_frequent_items, sql.RESERVOIR_FREQUENT_ITEMS_SQL),
    (fi.sticky_counts, sql.STICKY_COUNTS_SQL),
    (fi.sticky_frequent_items, sql.STICKY_FREQUENT_ITEMS_SQL),
    (fi.reservoir_marks, sql.RESERVOIR_MARKS_SQL),
    (fi.sticky_marks, sql.STICKY_MARKS_SQL),
    (fi.frequent_items_report, sql.FREQUENT_ITEMS_REPORT_SQL),
    (fi.top_items, sql.TOP_ITEMS_SQL),
    (fi.sampler_accuracy, sql.SAMPLER_ACCURACY_SQL),
    (fi.sticky_success_rate, sql.STICKY_SUCCESS_RATE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, job, query):
    tables = os.path.join(data_root, folder)
    assert_same(job(spark, tables), duckdb_result(tables, query))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_frequent_items_bounds(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    truth = duckdb_result(tables, f"WITH {sql.STREAM_PREFIX_CTE} SELECT c.*, s.phi, s.epsilon, s.t "
                                  "FROM counts c JOIN sizes s USING (stream_id)")
    got = {(r.stream_id, r.item): r.est_freq for r in fi.approx_frequent_items(spark, tables).collect()}
    for r in truth.itertuples():
        key = (r.stream_id, r.item)
        if r.freq >= r.phi * r.t:
            assert key in got, key
        if r.freq < (r.phi - r.epsilon) * r.t:
            assert key not in got, key
        if key in got:
            assert r.freq - r.epsilon * r.t <= got[key] <= r.freq


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_items_within_five_percent(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    exact = duckdb_result(tables, f"WITH {sql.STREAM_PREFIX_CTE} SELECT s.stream_id, s.t, "
                                  "(SELECT count(DISTINCT item) FROM prefix p WHERE p.stream_id = s.stream_id) AS d "
                                  "FROM sizes s")
    got = {r.stream_id: r for r in fi.approx_distinct_items(spark, tables).collect()}
    assert set(got) == set(exact.stream_id)
    for r in exact.itertuples():
        assert got[r.stream_id].t == r.t
        if r.d == 0:
            assert got[r.stream_id].distinct_items == 0
        else:
            assert math.isclose(got[r.stream_id].distinct_items, r.d, rel_tol=0.05)


def test_report_builds_each_structure_once(spark):
    rows = [(1, i, i % 3 * (i % 2), 100, 0.2, 0.1, 0.1) for i in range(100)]
    prefix = spark.createDataFrame(rows, "stream_id long, seq long, item long, n_items long, phi double, epsilon double, delta double")
    report = fi.marked_report(prefix, prefix.drop("seq", "item").distinct().selectExpr("*", "100L as t"))
    assert "md5(" not in report._jdf.queryExecution().optimizedPlan().toString()
    assert {r.item for r in report.where("method = 'exact'").collect()} == {0}
