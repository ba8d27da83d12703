-- Allocable memory change between consecutive exports of single-row clusters.
WITH d AS (SELECT DISTINCT * FROM capacity_feed), multi AS (SELECT DISTINCT cluster_name FROM (SELECT cluster_name, export_ts, count(*) AS n FROM d GROUP BY ALL) WHERE n > 1), s AS (SELECT * FROM d WHERE cluster_name NOT IN (SELECT cluster_name FROM multi)),
g AS (SELECT cluster_name, export_ts, round_even((CASE WHEN regexp_full_match(regexp_replace(mem_allocable_bytes, '^[ \t\r\n\f]+|[ \t\r\n\f]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(mem_allocable_bytes, '^[ \t\r\n\f]+|[ \t\r\n\f]+$', '', 'g') AS DOUBLE) END) / 1073741824.0, 2) AS mem_gb FROM s),
l AS (SELECT *, lag(export_ts) OVER w AS prev_export_ts, lag(mem_gb) OVER w AS prev_mem_gb FROM g
      WINDOW w AS (PARTITION BY cluster_name ORDER BY export_ts))
SELECT cluster_name, export_ts, prev_export_ts, mem_gb, prev_mem_gb, mem_gb - prev_mem_gb AS change_gb
FROM l WHERE prev_export_ts IS NOT NULL
