"""Reference SQL (DuckDB dialect) for the streamed item jobs.

A streamed job's final answer equals the batch answer over the whole log, so
these reuse the batch definitions of the prefix and its structures.
"""

from sparkmine.plans.frequent_items_sql import STREAM_PREFIX_CTE

INGEST_ITEM_EVENTS_SQL = r"""
SELECT DISTINCT stream_id, seq,
       CAST(trim(payload, ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) AS item, sent_at, received_at
FROM item_events
WHERE regexp_full_match(trim(payload, ' ' || chr(9) || chr(13) || chr(10)), '[+-]?[0-9]+')
  AND try_cast(trim(payload, ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) IS NOT NULL
"""

ITEM_EVENT_REJECTS_SQL = r"""
SELECT DISTINCT stream_id, seq, payload FROM item_events
WHERE NOT regexp_full_match(trim(payload, ' ' || chr(9) || chr(13) || chr(10)), '[+-]?[0-9]+')
   OR try_cast(trim(payload, ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) IS NULL
"""

STREAM_FIRST_N_SQL = f"WITH {STREAM_PREFIX_CTE} SELECT stream_id, seq, item FROM prefix"

STREAM_FREQUENT_ITEMS_SQL = f"WITH {STREAM_PREFIX_CTE} SELECT stream_id, item, freq FROM truth"

STREAM_RESERVOIR_SQL = f"WITH {STREAM_PREFIX_CTE} SELECT stream_id, seq, item FROM sample"

STREAM_STICKY_SQL = f"WITH {STREAM_PREFIX_CTE} SELECT stream_id, item, first_seq, est_freq FROM sticky"

STREAM_ITEM_COUNTS_SQL = f"""WITH {STREAM_PREFIX_CTE}
SELECT stream_id, item, count(*) AS freq, max(seq) AS last_seq FROM occ GROUP BY ALL
"""

STREAM_FREQUENT_ITEMS_REPORT_SQL = f"""WITH {STREAM_PREFIX_CTE},
reported AS (
  SELECT stream_id, 'exact' AS method, item FROM truth
  UNION ALL SELECT DISTINCT stream_id, 'reservoir', item FROM sample
  UNION ALL SELECT stream_id, 'sticky', item FROM sticky_reported
),
methods AS (
  SELECT s.stream_id, m.method,
         CASE m.method
           WHEN 'exact' THEN (SELECT count(*) FROM counts c WHERE c.stream_id = s.stream_id)
           WHEN 'reservoir' THEN CAST(ceil(1.0 / s.phi) AS BIGINT)
           ELSE (SELECT count(*) FROM sticky c WHERE c.stream_id = s.stream_id)
         END AS structure_size,
         (SELECT count(*) FROM reported r WHERE r.stream_id = s.stream_id AND r.method = m.method) AS n_reported
  FROM sizes s, (VALUES ('exact'), ('reservoir'), ('sticky')) m(method)
)
SELECT m.stream_id, m.method, m.structure_size, m.n_reported, r.item,
       CASE WHEN r.item IS NULL THEN NULL WHEN t.item IS NULL THEN '-' ELSE '+' END AS mark
FROM methods m
LEFT JOIN reported r ON r.stream_id = m.stream_id AND r.method = m.method
LEFT JOIN truth t ON t.stream_id = r.stream_id AND t.item = r.item
"""

STREAM_HOURLY_FREQUENT_ITEMS_SQL = f"""WITH occ AS ({INGEST_ITEM_EVENTS_SQL}),
counts AS (
  SELECT stream_id, CAST(date_trunc('hour', sent_at) AS TIMESTAMP) AS hour, item, count(*) AS freq FROM occ GROUP BY ALL
),
totals AS (SELECT stream_id, hour, sum(freq) AS total FROM counts GROUP BY ALL)
SELECT c.stream_id, c.hour, c.item, c.freq, CAST(t.total AS BIGINT) AS total
FROM counts c JOIN totals t USING (stream_id, hour) JOIN item_streams s USING (stream_id)
WHERE c.freq >= s.phi * CAST(t.total AS DOUBLE)
"""

LIVE_STREAM_STOP_REPORT_SQL = f"""WITH occ AS ({INGEST_ITEM_EVENTS_SQL}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY stream_id ORDER BY received_at, seq) AS arrival FROM occ
),
taken AS (SELECT r.*, s.n_items, s.phi FROM ranked r JOIN item_streams s USING (stream_id) WHERE r.arrival <= s.n_items),
totals AS (
  SELECT stream_id, count(*) AS n_taken, max(received_at) FILTER (WHERE arrival = n_items) AS full_at
  FROM taken GROUP BY stream_id
),
items AS (SELECT stream_id, item, phi, count(*) AS freq FROM taken GROUP BY ALL)
SELECT s.stream_id, coalesce(any_value(t.n_taken), 0) AS n_taken, any_value(t.full_at) AS full_at,
       count(i.item) AS distinct_items, count(*) FILTER (WHERE i.freq >= i.phi * CAST(t.n_taken AS DOUBLE)) AS n_frequent
FROM item_streams s LEFT JOIN totals t USING (stream_id) LEFT JOIN items i USING (stream_id)
GROUP BY s.stream_id
"""

STREAM_STICKY_OVER_TIME_SQL = f"""WITH {STREAM_PREFIX_CTE},
cuts AS (
  SELECT s.*, CAST(b.range AS INTEGER) AS block, CAST(ceil(b.range * s.n_items / 10.0) AS BIGINT) AS size
  FROM item_streams s, range(1, 11) b
),
numbered AS (SELECT stream_id, seq, item, row_number() OVER (PARTITION BY stream_id ORDER BY seq) AS rank FROM prefix),
sizes_at AS (
  SELECT c.stream_id, c.block, count(n.seq) AS t
  FROM cuts c LEFT JOIN numbered n ON n.stream_id = c.stream_id AND n.rank <= c.size GROUP BY ALL
),
tables AS (
  SELECT c.stream_id, c.block, n.item, count(*) AS freq, min(k.first_seq) AS first_seq, max(n.seq) AS last_seq,
         count(*) FILTER (WHERE n.seq >= k.first_seq) AS est_freq
  FROM cuts c JOIN numbered n ON n.stream_id = c.stream_id AND n.rank <= c.size
  JOIN sticky k ON k.stream_id = n.stream_id AND k.item = n.item
  GROUP BY ALL HAVING max(n.seq) >= min(k.first_seq)
),
reported AS (
  SELECT r.*, CASE WHEN r.freq >= c.phi * CAST(z.t AS DOUBLE) THEN '+' ELSE '-' END AS mark
  FROM tables r JOIN sizes_at z USING (stream_id, block) JOIN cuts c USING (stream_id, block)
  WHERE r.est_freq >= (c.phi - c.epsilon) * CAST(z.t AS DOUBLE)
)
SELECT z.stream_id, z.block, z.t,
       (SELECT count(*) FROM tables x WHERE x.stream_id = z.stream_id AND x.block = z.block) AS tracked,
       r.item, r.est_freq, r.mark
FROM sizes_at z LEFT JOIN reported r USING (stream_id, block)
"""
