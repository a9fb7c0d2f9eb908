"""Reference SQL (DuckDB dialect) for the per-stream frequent-item reports.

The prefix is cut with a plain ``row_number`` per stream, and the samplers use
the same md5 draw as the Spark jobs, so every value can be checked exactly.
"""

# Valid occurrences, each stream's first n_items of them, and prefix sizes.
STREAM_PREFIX_CTE = r"""
occ AS (
  SELECT DISTINCT stream_id, seq,
         CAST(trim(payload, ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) AS item
  FROM item_events
  WHERE regexp_full_match(trim(payload, ' ' || chr(9) || chr(13) || chr(10)), '[+-]?[0-9]+')
    AND try_cast(trim(payload, ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) IS NOT NULL
),
ranked AS (
  SELECT o.*, s.n_items, s.phi, s.epsilon, s.delta,
         row_number() OVER (PARTITION BY o.stream_id ORDER BY o.seq) AS pos
  FROM occ o JOIN item_streams s USING (stream_id)
),
prefix AS (SELECT * FROM ranked WHERE pos <= n_items),
sizes AS (
  SELECT s.stream_id, s.n_items, s.phi, s.epsilon, s.delta, count(p.seq) AS t
  FROM item_streams s LEFT JOIN prefix p USING (stream_id)
  GROUP BY ALL
),
counts AS (SELECT stream_id, item, count(*) AS freq FROM prefix GROUP BY ALL),
truth AS (
  SELECT c.stream_id, c.item, c.freq FROM counts c JOIN sizes s USING (stream_id)
  WHERE c.freq >= s.phi * s.t
),
sample AS (
  SELECT stream_id, seq, item FROM (
    SELECT p.*, row_number() OVER (
             PARTITION BY stream_id
             ORDER BY CAST(('0x' || substr(md5('42:reservoir:' || seq), 1, 13)) AS BIGINT) / CAST(4503599627370496 AS DOUBLE), seq
           ) AS draw_rank,
           CAST(ceil(1.0 / phi) AS BIGINT) AS m
    FROM prefix p
  ) WHERE draw_rank <= m
),
admitted AS (
  SELECT stream_id, item, min(seq) AS first_seq FROM prefix
  WHERE CAST(('0x' || substr(md5('42:sticky:' || seq), 1, 13)) AS BIGINT) / CAST(4503599627370496 AS DOUBLE)
        < (ln(1.0 / (delta * phi)) / epsilon) / n_items
  GROUP BY ALL
),
sticky AS (
  SELECT p.stream_id, p.item, a.first_seq, count(*) AS est_freq
  FROM prefix p JOIN admitted a ON p.stream_id = a.stream_id AND p.item = a.item AND p.seq >= a.first_seq
  GROUP BY ALL
),
sticky_reported AS (
  SELECT k.stream_id, k.item, k.est_freq FROM sticky k JOIN sizes s USING (stream_id)
  WHERE k.est_freq >= (s.phi - s.epsilon) * s.t
)
"""

ITEM_COUNTS_SQL = f"WITH {STREAM_PREFIX_CTE} SELECT stream_id, item, freq FROM counts"

FREQUENT_ITEMS_SQL = f"WITH {STREAM_PREFIX_CTE} SELECT stream_id, item, freq FROM truth"

RESERVOIR_SAMPLE_SQL = f"WITH {STREAM_PREFIX_CTE} SELECT stream_id, seq, item FROM sample"

RESERVOIR_FREQUENT_ITEMS_SQL = f"WITH {STREAM_PREFIX_CTE} SELECT DISTINCT stream_id, item FROM sample"

STICKY_COUNTS_SQL = f"WITH {STREAM_PREFIX_CTE} SELECT stream_id, item, first_seq, est_freq FROM sticky"

STICKY_FREQUENT_ITEMS_SQL = f"WITH {STREAM_PREFIX_CTE} SELECT stream_id, item, est_freq FROM sticky_reported"

RESERVOIR_MARKS_SQL = f"""WITH {STREAM_PREFIX_CTE}
SELECT DISTINCT r.stream_id, r.item, CASE WHEN t.item IS NULL THEN '-' ELSE '+' END AS mark
FROM sample r LEFT JOIN truth t USING (stream_id, item)
"""

STICKY_MARKS_SQL = f"""WITH {STREAM_PREFIX_CTE}
SELECT r.stream_id, r.item, CASE WHEN t.item IS NULL THEN '-' ELSE '+' END AS mark
FROM sticky_reported r LEFT JOIN truth t USING (stream_id, item)
"""

FREQUENT_ITEMS_REPORT_SQL = f"""WITH {STREAM_PREFIX_CTE}
SELECT s.stream_id, 'exact' AS method,
       (SELECT count(*) FROM counts c WHERE c.stream_id = s.stream_id) AS structure_size,
       (SELECT count(*) FROM truth c WHERE c.stream_id = s.stream_id) AS n_reported
FROM sizes s
UNION ALL
SELECT s.stream_id, 'reservoir', CAST(ceil(1.0 / s.phi) AS BIGINT),
       (SELECT count(DISTINCT item) FROM sample c WHERE c.stream_id = s.stream_id)
FROM sizes s
UNION ALL
SELECT s.stream_id, 'sticky',
       (SELECT count(*) FROM sticky c WHERE c.stream_id = s.stream_id),
       (SELECT count(*) FROM sticky_reported c WHERE c.stream_id = s.stream_id)
FROM sizes s
"""

TOP_ITEMS_SQL = f"""WITH {STREAM_PREFIX_CTE}
SELECT stream_id, CAST(rank AS INTEGER) AS rank, item, freq, freq / t AS share FROM (
  SELECT c.*, s.t, row_number() OVER (PARTITION BY c.stream_id ORDER BY c.freq DESC, c.item) AS rank
  FROM counts c JOIN sizes s USING (stream_id)
) WHERE rank <= 10
"""

SAMPLER_ACCURACY_SQL = f"""WITH {STREAM_PREFIX_CTE},
reported AS (
  SELECT DISTINCT stream_id, 'reservoir' AS method, item FROM sample
  UNION ALL SELECT stream_id, 'sticky', item FROM sticky_reported
),
methods AS (SELECT stream_id, m.method FROM sizes, (VALUES ('reservoir'), ('sticky')) m(method))
SELECT m.stream_id, m.method,
       (SELECT count(*) FROM truth t WHERE t.stream_id = m.stream_id) AS n_true,
       (SELECT count(*) FROM reported r WHERE r.stream_id = m.stream_id AND r.method = m.method) AS n_reported,
       (SELECT count(*) FROM reported r JOIN truth t USING (stream_id, item)
         WHERE r.stream_id = m.stream_id AND r.method = m.method) AS true_positives,
       (SELECT count(*) FROM reported r ANTI JOIN truth t USING (stream_id, item)
         WHERE r.stream_id = m.stream_id AND r.method = m.method) AS false_positives,
       (SELECT count(*) FROM truth t
         WHERE t.stream_id = m.stream_id
           AND NOT EXISTS (SELECT 1 FROM reported r
                           WHERE r.stream_id = t.stream_id AND r.item = t.item AND r.method = m.method)) AS missed
FROM methods m
"""

STICKY_SUCCESS_RATE_SQL = f"""WITH {STREAM_PREFIX_CTE},
seeds AS (SELECT range AS seed FROM range(1, 21)),
admitted_s AS (
  SELECT p.stream_id, s.seed, p.item, min(p.seq) AS first_seq FROM prefix p, seeds s
  WHERE CAST(('0x' || substr(md5(s.seed || ':sticky:' || p.seq), 1, 13)) AS BIGINT) / CAST(4503599627370496 AS DOUBLE)
        < (ln(1.0 / (p.delta * p.phi)) / p.epsilon) / p.n_items
  GROUP BY ALL
),
est AS (
  SELECT a.stream_id, a.seed, a.item, count(*) AS est_freq
  FROM admitted_s a JOIN prefix p ON p.stream_id = a.stream_id AND p.item = a.item AND p.seq >= a.first_seq
  GROUP BY ALL
),
rep AS (
  SELECT e.* FROM est e JOIN sizes z USING (stream_id) WHERE e.est_freq >= (z.phi - z.epsilon) * z.t
),
runs AS (
  SELECT z.stream_id, s.seed,
         (SELECT count(*) FROM rep r WHERE r.stream_id = z.stream_id AND r.seed = s.seed) AS n_reported,
         (SELECT count(*) FROM truth t WHERE t.stream_id = z.stream_id
            AND NOT EXISTS (SELECT 1 FROM rep r WHERE r.stream_id = t.stream_id AND r.seed = s.seed
                              AND r.item = t.item)) AS n_missed
  FROM sizes z, seeds s
)
SELECT stream_id, CAST(count(*) FILTER (WHERE n_missed = 0) AS INTEGER) AS runs_all_found,
       avg(n_reported) AS mean_reported
FROM runs GROUP BY stream_id
"""
