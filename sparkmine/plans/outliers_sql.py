"""Reference SQL (DuckDB dialect) for the outlier reports.

Each constant states what one report returns, over views named after the
tables. Exact counts use a brute-force pair join within each set, so they are
independent of the grid pruning the Spark jobs use.
"""

# Usable points of 2-D sets with a threshold, their settings and grid cells.
PLANAR_CELLS_CTE = """
pts AS (
  SELECT DISTINCT point_id, set_id, x, y FROM points
  WHERE isfinite(x) AND isfinite(y)
),
sets AS (
  SELECT set_id, dist_threshold AS d, CAST(min_neighbors AS BIGINT) AS m
  FROM point_sets WHERE dim = 2 AND dist_threshold IS NOT NULL
),
cells AS (
  SELECT p.set_id, p.point_id, p.x, p.y, s.d, s.m,
         CAST(floor(p.x / (s.d / (2 * sqrt(2)))) AS BIGINT) AS cell_i,
         CAST(floor(p.y / (s.d / (2 * sqrt(2)))) AS BIGINT) AS cell_j
  FROM pts p JOIN sets s USING (set_id)
),
cc AS (
  SELECT set_id, cell_i, cell_j, count(*) AS size FROM cells GROUP BY ALL
),
nb AS (
  SELECT a.set_id, a.cell_i, a.cell_j, a.size,
         CAST(sum(b.size) FILTER (WHERE abs(b.cell_i - a.cell_i) <= 1 AND abs(b.cell_j - a.cell_j) <= 1) AS BIGINT) AS n3,
         CAST(sum(b.size) AS BIGINT) AS n7
  FROM cc a JOIN cc b
    ON a.set_id = b.set_id AND abs(b.cell_i - a.cell_i) <= 3 AND abs(b.cell_j - a.cell_j) <= 3
  GROUP BY ALL
),
lab AS (
  SELECT nb.*, s.m,
         CASE WHEN n3 > s.m THEN 'non-outlier' WHEN n7 <= s.m THEN 'sure-outlier' ELSE 'uncertain' END AS label
  FROM nb JOIN sets s USING (set_id)
),
nbr AS (
  SELECT a.set_id, a.point_id, a.x, a.y, a.m, a.cell_i, a.cell_j, count(*) AS neighbors
  FROM cells a JOIN cells b
    ON a.set_id = b.set_id AND sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) <= a.d
  GROUP BY ALL
)
"""

POINT_COUNT_SQL = """
WITH pts AS (SELECT DISTINCT point_id, set_id FROM points WHERE isfinite(x) AND isfinite(y))
SELECT s.set_id, count(p.point_id) AS n_points
FROM point_sets s LEFT JOIN pts p USING (set_id)
WHERE s.dim = 2 GROUP BY s.set_id
"""

ASSIGN_CELLS_SQL = f"WITH {PLANAR_CELLS_CTE} SELECT set_id, point_id, x, y, cell_i, cell_j FROM cells"

CELL_COUNTS_SQL = f"WITH {PLANAR_CELLS_CTE} SELECT set_id, cell_i, cell_j, size FROM cc"

CELL_NEIGHBORHOODS_SQL = f"WITH {PLANAR_CELLS_CTE} SELECT set_id, cell_i, cell_j, size, n3, n7 FROM nb"

POINT_LABELS_SQL = f"""WITH {PLANAR_CELLS_CTE}
SELECT c.set_id, c.point_id, c.x, c.y, c.cell_i, c.cell_j, l.n3, l.n7, l.label
FROM cells c JOIN lab l USING (set_id, cell_i, cell_j)
"""

APPROX_OUTLIER_SUMMARY_SQL = f"""WITH {PLANAR_CELLS_CTE}
SELECT s.set_id,
       CAST(coalesce(sum(l.size) FILTER (WHERE l.label = 'sure-outlier'), 0) AS BIGINT) AS sure_outliers,
       CAST(coalesce(sum(l.size) FILTER (WHERE l.label = 'uncertain'), 0) AS BIGINT) AS uncertain_points,
       CAST(coalesce(sum(l.size) FILTER (WHERE l.label = 'non-outlier'), 0) AS BIGINT) AS non_outliers
FROM sets s LEFT JOIN lab l USING (set_id) GROUP BY s.set_id
"""

TOP_CELLS_SQL = f"""WITH {PLANAR_CELLS_CTE}
SELECT set_id, CAST(rank AS INTEGER) AS rank, cell_i, cell_j, size FROM (
  SELECT *, row_number() OVER (PARTITION BY set_id ORDER BY size DESC, cell_i, cell_j) AS rank FROM cc
) WHERE rank <= 10
"""

CELL_SIZE_HISTOGRAM_SQL = f"""WITH {PLANAR_CELLS_CTE}
SELECT set_id, size, count(*) AS n_cells FROM cc GROUP BY ALL
"""

GRID_OUTLIER_SWEEP_SQL = """
WITH pts AS (
  SELECT DISTINCT point_id, set_id, x, y FROM points WHERE isfinite(x) AND isfinite(y)
),
sets AS (
  SELECT set_id, f.factor, f.factor * dist_threshold AS d, CAST(min_neighbors AS BIGINT) AS m
  FROM point_sets, (VALUES (0.25), (0.5), (1.0), (2.0), (4.0)) f(factor)
  WHERE dim = 2 AND dist_threshold IS NOT NULL
),
cells AS (
  SELECT s.set_id, s.factor, s.d, s.m,
         CAST(floor(p.x / (s.d / (2 * sqrt(2)))) AS BIGINT) AS cell_i,
         CAST(floor(p.y / (s.d / (2 * sqrt(2)))) AS BIGINT) AS cell_j
  FROM pts p JOIN sets s USING (set_id)
),
cc AS (SELECT set_id, factor, d, m, cell_i, cell_j, count(*) AS size FROM cells GROUP BY ALL),
nb AS (
  SELECT a.set_id, a.factor, a.m, a.size,
         sum(b.size) FILTER (WHERE abs(b.cell_i - a.cell_i) <= 1 AND abs(b.cell_j - a.cell_j) <= 1) AS n3,
         sum(b.size) AS n7
  FROM cc a JOIN cc b ON a.set_id = b.set_id AND a.factor = b.factor
    AND abs(b.cell_i - a.cell_i) <= 3 AND abs(b.cell_j - a.cell_j) <= 3
  GROUP BY a.set_id, a.factor, a.m, a.cell_i, a.cell_j, a.size
)
SELECT s.set_id, CAST(s.factor AS DOUBLE) AS factor, s.d AS dist_threshold,
       CAST(coalesce(sum(nb.size) FILTER (WHERE nb.n3 <= nb.m AND nb.n7 <= nb.m), 0) AS BIGINT) AS sure_outliers,
       CAST(coalesce(sum(nb.size) FILTER (WHERE nb.n3 <= nb.m AND nb.n7 > nb.m), 0) AS BIGINT) AS uncertain_points,
       CAST(coalesce(sum(nb.size) FILTER (WHERE nb.n3 > nb.m), 0) AS BIGINT) AS non_outliers
FROM sets s LEFT JOIN nb ON nb.set_id = s.set_id AND nb.factor = s.factor
GROUP BY s.set_id, s.factor, s.d
"""

DISTANCE_PAIRS_SQL = f"""WITH {PLANAR_CELLS_CTE}
SELECT a.set_id, a.point_id AS id_a, b.point_id AS id_b,
       sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS dist
FROM cells a JOIN cells b
  ON a.set_id = b.set_id AND a.point_id < b.point_id
 AND sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) <= a.d
"""

NEIGHBOR_COUNTS_SQL = f"WITH {PLANAR_CELLS_CTE} SELECT set_id, point_id, x, y, neighbors FROM nbr"

EXACT_OUTLIERS_SQL = f"WITH {PLANAR_CELLS_CTE} SELECT set_id, point_id, x, y, neighbors FROM nbr WHERE neighbors <= m"

TOP_OUTLIERS_SQL = f"""WITH {PLANAR_CELLS_CTE}
SELECT set_id, CAST(rank AS INTEGER) AS rank, point_id, x, y, neighbors FROM (
  SELECT *, row_number() OVER (PARTITION BY set_id ORDER BY neighbors, point_id) AS rank
  FROM nbr WHERE neighbors <= m
) WHERE rank <= 10
"""

NEIGHBOR_COUNT_HISTOGRAM_SQL = f"""WITH {PLANAR_CELLS_CTE}
SELECT set_id, neighbors, count(*) AS n_points FROM nbr GROUP BY ALL
"""

OUTLIER_COMPARISON_SQL = f"""WITH {PLANAR_CELLS_CTE},
per_point AS (
  SELECT n.set_id, n.neighbors <= n.m AS exact, l.label
  FROM nbr n JOIN lab l USING (set_id, cell_i, cell_j)
)
SELECT s.set_id,
       count(p.set_id) AS n_points,
       count(*) FILTER (WHERE p.exact) AS exact_outliers,
       count(*) FILTER (WHERE p.label = 'sure-outlier') AS sure_outliers,
       count(*) FILTER (WHERE p.label = 'uncertain') AS uncertain_points
FROM sets s LEFT JOIN per_point p USING (set_id) GROUP BY s.set_id
"""

OUTLIER_CLASS_AGREEMENT_SQL = f"""WITH {PLANAR_CELLS_CTE}
SELECT n.set_id, l.label, count(*) AS n_points, count(*) FILTER (WHERE n.neighbors <= n.m) AS exact_outliers
FROM nbr n JOIN lab l USING (set_id, cell_i, cell_j) GROUP BY ALL
"""

REFINE_UNCERTAIN_POINTS_SQL = f"""WITH {PLANAR_CELLS_CTE}
SELECT n.set_id, n.point_id, l.n3, l.n7, n.neighbors, n.neighbors <= n.m AS is_outlier
FROM nbr n JOIN lab l USING (set_id, cell_i, cell_j) WHERE l.label = 'uncertain'
"""

NEIGHBOR_COUNTS_WITHIN_RADIUS_SQL = f"""WITH {PLANAR_CELLS_CTE}
SELECT a.set_id, a.point_id, CAST(f.factor AS DOUBLE) AS factor, f.factor * a.d AS radius,
       count(*) FILTER (WHERE sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) <= f.factor * a.d)
         AS neighbors
FROM cells a JOIN cells b USING (set_id), (VALUES (0.25::DOUBLE), (0.5), (1.0), (2.0), (4.0)) f(factor)
GROUP BY ALL
"""

OUTLIERS_BY_LOAD_DAY_SQL = """
WITH pts AS (
  SELECT DISTINCT p.point_id, p.set_id, p.x, p.y, CAST(p.loaded_at AS DATE) AS day, s.dist_threshold AS d,
         CAST(s.min_neighbors AS BIGINT) AS m
  FROM points p JOIN point_sets s USING (set_id)
  WHERE s.dim = 2 AND s.dist_threshold > 0 AND isfinite(p.x) AND isfinite(p.y)
),
days AS (SELECT DISTINCT set_id, day FROM pts),
met AS (
  SELECT a.set_id, a.point_id, a.day AS own, b.day AS other, a.m, count(*) AS n
  FROM pts a JOIN pts b
    ON a.set_id = b.set_id AND sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) <= a.d
  GROUP BY ALL
),
states AS (
  SELECT g.set_id, g.day, t.point_id, t.own, sum(t.n) FILTER (WHERE t.other <= g.day) <= t.m AS is_outlier
  FROM met t JOIN days g ON t.set_id = g.set_id AND t.own <= g.day
  GROUP BY g.set_id, g.day, t.point_id, t.own, t.m
),
steps AS (
  SELECT *, lag(is_outlier) OVER (PARTITION BY set_id, point_id ORDER BY day) AS before FROM states
)
SELECT set_id, day AS load_date, count(*) AS n_points, count(*) FILTER (WHERE is_outlier) AS outliers,
       count(*) FILTER (WHERE is_outlier AND own = day) AS new_outliers,
       count(*) FILTER (WHERE before AND NOT is_outlier) AS resolved_outliers
FROM steps GROUP BY set_id, day
"""
