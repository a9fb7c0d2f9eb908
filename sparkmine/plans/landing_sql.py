"""Reference SQL (DuckDB dialect) for jobs over landed point lines."""

# Valid landed lines of known sets, as points.
LANDED_POINTS_CTE = r"""
lines AS (SELECT DISTINCT file_path, line_no, line FROM point_lines),
split_lines AS (
  SELECT file_path, line_no, string_split(line, ',') AS parts,
         regexp_extract(file_path, '([^/]+)/[^/]*$', 1) AS folder
  FROM lines
),
fields AS (
  SELECT file_path, line_no, folder,
         trim(parts[1], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS a,
         trim(parts[2], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS b
  FROM split_lines WHERE len(parts) >= 2
),
landed AS (
  SELECT f.file_path, f.line_no, s.set_id, CAST(f.a AS DOUBLE) AS x, CAST(f.b AS DOUBLE) AS y
  FROM fields f JOIN point_sets s ON s.name = f.folder
  WHERE regexp_full_match(f.a, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND regexp_full_match(f.b, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND coalesce(isfinite(try_cast(f.a AS DOUBLE)), false)
    AND coalesce(isfinite(try_cast(f.b AS DOUBLE)), false)
)
"""

LOAD_POINT_LINES_SQL = f"WITH {LANDED_POINTS_CTE} SELECT file_path, line_no, set_id, x, y FROM landed"

OUTLIER_COMPARISON_REPORT_SQL = f"""WITH {LANDED_POINTS_CTE},
sets AS (
  SELECT set_id, dist_threshold AS d, CAST(min_neighbors AS BIGINT) AS m
  FROM point_sets WHERE dim = 2 AND dist_threshold IS NOT NULL
),
cells AS (
  SELECT l.*, s.d, s.m,
         CAST(floor(l.x / (s.d / (2 * sqrt(2)))) AS BIGINT) AS cell_i,
         CAST(floor(l.y / (s.d / (2 * sqrt(2)))) AS BIGINT) AS cell_j
  FROM landed l JOIN sets s USING (set_id)
),
cc AS (SELECT set_id, m, cell_i, cell_j, count(*) AS size FROM cells GROUP BY ALL),
nb AS (
  SELECT a.set_id, a.m, a.size,
         sum(b.size) FILTER (WHERE abs(b.cell_i - a.cell_i) <= 1 AND abs(b.cell_j - a.cell_j) <= 1) AS n3,
         sum(b.size) AS n7
  FROM cc a JOIN cc b ON a.set_id = b.set_id AND abs(b.cell_i - a.cell_i) <= 3 AND abs(b.cell_j - a.cell_j) <= 3
  GROUP BY a.set_id, a.m, a.cell_i, a.cell_j, a.size
),
nbr AS (
  SELECT a.set_id, a.file_path, a.line_no, a.m, count(*) AS neighbors
  FROM cells a JOIN cells b
    ON a.set_id = b.set_id AND sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) <= a.d
  GROUP BY ALL
)
SELECT s.set_id,
       (SELECT count(*) FROM cells c WHERE c.set_id = s.set_id) AS n_points,
       (SELECT count(*) FROM nbr n WHERE n.set_id = s.set_id AND n.neighbors <= n.m) AS exact_outliers,
       CAST(coalesce((SELECT sum(size) FROM nb WHERE nb.set_id = s.set_id AND n3 <= m AND n7 <= m), 0) AS BIGINT)
         AS sure_outliers,
       CAST(coalesce((SELECT sum(size) FROM nb WHERE nb.set_id = s.set_id AND n3 <= m AND n7 > m), 0) AS BIGINT)
         AS uncertain_points,
       CAST(coalesce((SELECT sum(size) FROM nb WHERE nb.set_id = s.set_id AND n3 > m), 0) AS BIGINT) AS non_outliers
FROM sets s
"""

SCREEN_LANDED_POINTS_SQL = f"""WITH {LANDED_POINTS_CTE},
loaded AS (SELECT DISTINCT point_id, set_id, x, y FROM points WHERE isfinite(x) AND isfinite(y)),
screened AS (
  SELECT l.file_path, l.line_no, l.set_id, l.x, l.y, s.min_neighbors,
         1 + count(p.point_id) AS neighbors
  FROM landed l JOIN point_sets s ON s.set_id = l.set_id AND s.dim = 2 AND s.dist_threshold > 0
  LEFT JOIN loaded p
    ON p.set_id = l.set_id AND sqrt((l.x - p.x) * (l.x - p.x) + (l.y - p.y) * (l.y - p.y)) <= s.dist_threshold
  GROUP BY ALL
)
SELECT file_path, line_no, set_id, x, y, neighbors, neighbors <= min_neighbors AS is_outlier FROM screened
"""
