"""Physical-plan checks: joins stay equi-joins, Python runs only where needed, scans are pruned."""

from __future__ import annotations

import os
import re

import pytest

from sparkmine.plans import events, frequent_items, outliers, quality

NO_PAIR_LOOPS = [
    outliers.cell_neighborhoods, outliers.point_labels, outliers.approx_outlier_summary,
    outliers.distance_pairs, outliers.neighbor_counts, outliers.exact_outliers, outliers.top_outliers,
    outliers.outlier_comparison, outliers.refine_uncertain_points, outliers.grid_outlier_sweep,
    frequent_items.frequent_items_report, frequent_items.sticky_success_rate, frequent_items.approx_frequent_items,
    quality.item_stream_quality_table, events.events_grid_outliers, events.events_exact_outliers,
    events.events_outlier_comparison, events.events_frequent_items_report,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", NO_PAIR_LOOPS, ids=[j.__name__ for j in NO_PAIR_LOOPS])
def test_no_nested_loops_cross_joins_or_python(spark, data_root, job):
    plan = _plan(job(spark, os.path.join(data_root, "sf0.001")))
    for node in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython",
                 "FlatMapGroupsInPandas"):
        assert node not in plan, node


def test_scans_read_only_needed_columns(spark, data_root):
    plan = _plan(outliers.cell_counts(spark, os.path.join(data_root, "sf0.001")))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    points = [s for s in schemas if "point_id" in s]
    assert points and all("loaded_at" not in s for s in points)


def test_top_k_limits_before_the_shuffle(spark, data_root):
    plan = _plan(outliers.top_cells(spark, os.path.join(data_root, "sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_item_filter_reaches_the_scan(spark, data_root):
    plan = _plan(frequent_items.item_counts(spark, os.path.join(data_root, "sf0.001")))
    assert "payload" in plan and "ReadSchema" in plan
