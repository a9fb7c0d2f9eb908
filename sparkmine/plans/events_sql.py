"""Reference SQL (DuckDB dialect) for the event-log reports."""

# Event points (a bag) with their grid cells at D = 3, and grid labels at M = 3.
EVENT_POINTS_CTE = """
pts AS (
  SELECT event_id, CAST(value AS DOUBLE) AS x, try_cast(json_extract_string(props, '$.k') AS DOUBLE) AS y
  FROM events
),
usable AS (SELECT * FROM pts WHERE coalesce(isfinite(x) AND isfinite(y), false)),
cells AS (
  SELECT *, CAST(floor(x / (3.0 / (2 * sqrt(2)))) AS BIGINT) AS cell_i,
            CAST(floor(y / (3.0 / (2 * sqrt(2)))) AS BIGINT) AS cell_j
  FROM usable
),
cc AS (SELECT cell_i, cell_j, count(*) AS size FROM cells GROUP BY ALL),
nb AS (
  SELECT a.cell_i, a.cell_j, a.size,
         sum(b.size) FILTER (WHERE abs(b.cell_i - a.cell_i) <= 1 AND abs(b.cell_j - a.cell_j) <= 1) AS n3,
         sum(b.size) AS n7
  FROM cc a JOIN cc b ON abs(b.cell_i - a.cell_i) <= 3 AND abs(b.cell_j - a.cell_j) <= 3
  GROUP BY ALL
),
lab AS (
  SELECT *, CASE WHEN n3 > 3 THEN 'non-outlier' WHEN n7 <= 3 THEN 'sure-outlier' ELSE 'uncertain' END AS label FROM nb
),
numbered AS (SELECT *, row_number() OVER () AS rid FROM cells),
nbr AS (
  SELECT a.rid, a.event_id, a.x, a.y, count(*) AS neighbors
  FROM numbered a JOIN numbered b
    ON b.cell_i BETWEEN a.cell_i - 3 AND a.cell_i + 3 AND b.cell_j BETWEEN a.cell_j - 3 AND a.cell_j + 3
   AND sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) <= 3.0
  GROUP BY ALL
)
"""

EVENTS_GRID_OUTLIERS_SQL = f"""WITH {EVENT_POINTS_CTE}
SELECT CAST(coalesce(sum(size) FILTER (WHERE label = 'sure-outlier'), 0) AS BIGINT) AS sure_outliers,
       CAST(coalesce(sum(size) FILTER (WHERE label = 'uncertain'), 0) AS BIGINT) AS uncertain_points,
       CAST(coalesce(sum(size) FILTER (WHERE label = 'non-outlier'), 0) AS BIGINT) AS non_outliers
FROM lab
"""

EVENTS_EXACT_OUTLIERS_SQL = f"""WITH {EVENT_POINTS_CTE}
SELECT event_id, x, y, neighbors FROM nbr WHERE neighbors <= 3
"""

EVENTS_OUTLIER_COMPARISON_SQL = f"""WITH {EVENT_POINTS_CTE}
SELECT (SELECT count(*) FROM usable) AS n_points,
       (SELECT count(*) FROM nbr WHERE neighbors <= 3) AS exact_outliers,
       CAST(coalesce((SELECT sum(size) FROM lab WHERE label = 'sure-outlier'), 0) AS BIGINT) AS sure_outliers,
       CAST(coalesce((SELECT sum(size) FROM lab WHERE label = 'uncertain'), 0) AS BIGINT) AS uncertain_points
"""

EVENTS_FREQUENT_ITEMS_REPORT_SQL = """
WITH items AS (
  SELECT event_id AS seq, CAST(floor(value / 10.0) AS BIGINT) AS item FROM events WHERE coalesce(isfinite(value), false)
),
n AS (SELECT count(*) AS n FROM items),
drawn AS (
  SELECT i.*,
         CAST(('0x' || substr(md5('42:reservoir:' || seq), 1, 13)) AS BIGINT) / CAST(4503599627370496 AS DOUBLE) AS ur,
         CAST(('0x' || substr(md5('42:sticky:' || seq), 1, 13)) AS BIGINT) / CAST(4503599627370496 AS DOUBLE) AS us
  FROM items i
),
truth AS (
  SELECT item FROM items, n GROUP BY item, n.n HAVING count(*) >= CAST(0.0625 AS DOUBLE) * n.n
),
sample AS (
  SELECT DISTINCT item FROM (SELECT *, row_number() OVER (ORDER BY ur, seq, item) AS rk FROM drawn) WHERE rk <= 16
),
admitted AS (
  SELECT item, min(seq) AS first_seq FROM drawn, n
  WHERE us < (ln(1.0 / (CAST(0.1 AS DOUBLE) * CAST(0.0625 AS DOUBLE))) / CAST(0.03125 AS DOUBLE)) / n.n
  GROUP BY item
),
sticky AS (
  SELECT a.item FROM admitted a JOIN items i ON i.item = a.item AND i.seq >= a.first_seq, n
  GROUP BY a.item, n.n HAVING count(*) >= (CAST(0.0625 AS DOUBLE) - CAST(0.03125 AS DOUBLE)) * n.n
)
SELECT 'exact' AS method, item, '+' AS mark FROM truth
UNION ALL
SELECT 'reservoir', s.item, CASE WHEN t.item IS NULL THEN '-' ELSE '+' END FROM sample s LEFT JOIN truth t USING (item)
UNION ALL
SELECT 'sticky', s.item, CASE WHEN t.item IS NULL THEN '-' ELSE '+' END FROM sticky s LEFT JOIN truth t USING (item)
"""
