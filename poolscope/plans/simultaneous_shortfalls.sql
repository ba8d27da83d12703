-- Runs of successive exports at which two clusters of one datacenter are both below zero memory.
WITH e AS (SELECT export_ts, row_number() OVER (ORDER BY export_ts) AS no FROM (SELECT DISTINCT export_ts FROM capacity_feed)),
t AS (SELECT DISTINCT *, regexp_replace(mem_allocable_bytes, '^[ \t\r\n\f]+|[ \t\r\n\f]+$', '', 'g') AS m FROM capacity_feed
      WHERE datacenter <> '' AND cluster_name IS NOT NULL),
s AS (SELECT datacenter, cluster_name, no, export_ts,
             sum(CASE WHEN regexp_full_match(m, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(m AS DOUBLE) END)
             / 1073741824.0 AS free
      FROM t JOIN e USING (export_ts) GROUP BY ALL HAVING free < 0),
p AS (SELECT a.datacenter, a.cluster_name AS cluster_a, b.cluster_name AS cluster_b, a.export_ts, a.free + b.free AS both_free,
             a.no - row_number() OVER (PARTITION BY a.datacenter, a.cluster_name, b.cluster_name ORDER BY a.no) AS run
      FROM s a JOIN s b ON a.datacenter = b.datacenter AND a.no = b.no AND a.cluster_name < b.cluster_name)
SELECT datacenter, cluster_a, cluster_b, min(export_ts) AS from_ts, max(export_ts) AS to_ts, count(*) AS exports,
       min(both_free) AS lowest_gb
FROM p GROUP BY datacenter, cluster_a, cluster_b, run
