"""Reference SQL (DuckDB dialect) for the data-quality tables."""

POINT_SET_QUALITY_SQL = """
WITH ids AS (SELECT DISTINCT point_id, set_id, x, y FROM points),
cls AS (
  SELECT *, x IS NULL OR y IS NULL AS is_null, coalesce(isfinite(x) AND isfinite(y), false) AS usable FROM ids
),
shared AS (
  SELECT set_id, sum(n) AS shared_coord_points FROM (
    SELECT set_id, x + 0.0 AS x, y + 0.0 AS y, count(*) AS n FROM cls WHERE usable GROUP BY ALL HAVING count(*) >= 2
  ) GROUP BY set_id
),
per_set AS (
  SELECT set_id, count(*) AS n_ids, count(*) FILTER (WHERE is_null) AS null_ids,
         count(*) FILTER (WHERE NOT is_null AND NOT usable) AS nonfinite_ids,
         count(*) FILTER (WHERE usable) AS n_points
  FROM cls GROUP BY set_id
),
raw AS (SELECT set_id, count(*) AS n_rows FROM points GROUP BY set_id)
SELECT s.set_id, coalesce(r.n_rows, 0) AS n_rows, coalesce(p.n_ids, 0) AS n_ids,
       coalesce(r.n_rows, 0) - coalesce(p.n_ids, 0) AS repeated_rows,
       coalesce(p.null_ids, 0) AS null_ids, coalesce(p.nonfinite_ids, 0) AS nonfinite_ids,
       coalesce(p.n_points, 0) AS n_points, CAST(coalesce(h.shared_coord_points, 0) AS BIGINT) AS shared_coord_points
FROM point_sets s LEFT JOIN raw r USING (set_id) LEFT JOIN per_set p USING (set_id) LEFT JOIN shared h USING (set_id)
WHERE s.dim = 2
"""

ITEM_STREAM_QUALITY_SQL = r"""
WITH pos AS (
  SELECT stream_id, seq, any_value(received_at) AS received_at,
         bool_or(NOT coalesce(regexp_full_match(trim(payload, ' ' || chr(9) || chr(13) || chr(10)), '[+-]?[0-9]+')
                 AND try_cast(trim(payload, ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) IS NOT NULL, false))
           AS invalid
  FROM item_events GROUP BY ALL
),
late AS (
  SELECT stream_id, seq,
         coalesce(received_at > min(received_at) OVER (
           PARTITION BY stream_id ORDER BY seq ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), false) AS is_late
  FROM pos
),
per_stream AS (
  SELECT stream_id, count(*) AS n_positions, count(*) FILTER (WHERE invalid) AS invalid_positions, max(seq) AS max_seq
  FROM pos GROUP BY stream_id
),
lates AS (SELECT stream_id, count(*) FILTER (WHERE is_late) AS late_positions FROM late GROUP BY stream_id),
raw AS (SELECT stream_id, count(*) AS n_records FROM item_events GROUP BY stream_id)
SELECT s.stream_id, coalesce(r.n_records, 0) AS n_records, coalesce(p.n_positions, 0) AS n_positions,
       coalesce(r.n_records, 0) - coalesce(p.n_positions, 0) AS repeated_records,
       coalesce(p.invalid_positions, 0) AS invalid_positions, p.max_seq,
       coalesce(p.max_seq + 1 - p.n_positions, 0) AS missing_positions,
       coalesce(l.late_positions, 0) AS late_positions
FROM item_streams s LEFT JOIN raw r USING (stream_id) LEFT JOIN per_stream p USING (stream_id)
LEFT JOIN lates l USING (stream_id)
"""

VECTOR_QUALITY_SQL = """
WITH sets AS (SELECT set_id, dim FROM point_sets WHERE dim > 2),
ids AS (SELECT DISTINCT ON (vec_id) vec_id, set_id, CAST(vec AS DOUBLE[]) AS vec FROM vectors),
cls AS (
  SELECT i.set_id,
         CASE WHEN vec IS NULL THEN 'null'
              WHEN len(vec) <> dim THEN 'wrong_length'
              WHEN len(list_filter(vec, lambda v: NOT isfinite(v))) > 0 THEN 'nonfinite' END AS problem
  FROM ids i JOIN sets USING (set_id)
),
per_set AS (
  SELECT set_id, count(*) AS n_ids, count(*) FILTER (WHERE problem = 'null') AS null_ids,
         count(*) FILTER (WHERE problem = 'wrong_length') AS wrong_length_ids,
         count(*) FILTER (WHERE problem = 'nonfinite') AS nonfinite_ids,
         count(*) FILTER (WHERE problem IS NULL) AS n_vectors
  FROM cls GROUP BY set_id
),
raw AS (SELECT set_id, count(*) AS n_rows FROM vectors GROUP BY set_id)
SELECT s.set_id, coalesce(r.n_rows, 0) AS n_rows, coalesce(p.n_ids, 0) AS n_ids, coalesce(p.null_ids, 0) AS null_ids,
       coalesce(p.wrong_length_ids, 0) AS wrong_length_ids, coalesce(p.nonfinite_ids, 0) AS nonfinite_ids,
       coalesce(p.n_vectors, 0) AS n_vectors
FROM sets s LEFT JOIN raw r USING (set_id) LEFT JOIN per_set p USING (set_id)
"""
