"""Outlier reports against brute-force reference SQL on the test tables."""

from __future__ import annotations

import os

import pytest

from sparkmine.plans import outliers, outliers_sql
from tests.oracle import assert_same, duckdb_result

CASES = [
    (outliers.point_count, outliers_sql.POINT_COUNT_SQL),
    (outliers.assign_cells, outliers_sql.ASSIGN_CELLS_SQL),
    (outliers.cell_counts, outliers_sql.CELL_COUNTS_SQL),
    (outliers.cell_neighborhoods, outliers_sql.CELL_NEIGHBORHOODS_SQL),
    (outliers.point_labels, outliers_sql.POINT_LABELS_SQL),
    (outliers.approx_outlier_summary, outliers_sql.APPROX_OUTLIER_SUMMARY_SQL),
    (outliers.top_cells, outliers_sql.TOP_CELLS_SQL),
    (outliers.cell_size_histogram, outliers_sql.CELL_SIZE_HISTOGRAM_SQL),
    (outliers.grid_outlier_sweep, outliers_sql.GRID_OUTLIER_SWEEP_SQL),
    (outliers.distance_pairs, outliers_sql.DISTANCE_PAIRS_SQL),
    (outliers.neighbor_counts, outliers_sql.NEIGHBOR_COUNTS_SQL),
    (outliers.exact_outliers, outliers_sql.EXACT_OUTLIERS_SQL),
    (outliers.top_outliers, outliers_sql.TOP_OUTLIERS_SQL),
    (outliers.neighbor_count_histogram, outliers_sql.NEIGHBOR_COUNT_HISTOGRAM_SQL),
    (outliers.outlier_comparison, outliers_sql.OUTLIER_COMPARISON_SQL),
    (outliers.outlier_class_agreement, outliers_sql.OUTLIER_CLASS_AGREEMENT_SQL),
    (outliers.refine_uncertain_points, outliers_sql.REFINE_UNCERTAIN_POINTS_SQL),
    (outliers.neighbor_counts_within_radius, outliers_sql.NEIGHBOR_COUNTS_WITHIN_RADIUS_SQL),
    (outliers.outliers_by_load_day, outliers_sql.OUTLIERS_BY_LOAD_DAY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    tables = os.path.join(data_root, folder)
    assert_same(job(spark, tables), duckdb_result(tables, sql))


@pytest.mark.parametrize("job,sql", [
    (outliers.neighbor_counts, outliers_sql.NEIGHBOR_COUNTS_SQL),
    (outliers.exact_outliers, outliers_sql.EXACT_OUTLIERS_SQL),
    (outliers.refine_uncertain_points, outliers_sql.REFINE_UNCERTAIN_POINTS_SQL),
], ids=["neighbor_counts", "exact_outliers", "refine_uncertain_points"])
def test_refined_cell_pairs_stay_exact(spark, data_root, monkeypatch, job, sql):
    """Split every straddling pair of cells down several levels; counts must not change."""
    from sparkmine.operators import neighbors

    monkeypatch.setattr(neighbors, "REFINE_ABOVE", 2)
    monkeypatch.setattr(neighbors, "MAX_LEVEL", 3)
    tables = os.path.join(data_root, "odd")
    assert_same(job(spark, tables), duckdb_result(tables, sql))
