-- Per cluster: exports, range and mean of allocable memory and mean storage, in unrounded GB.
WITH d AS (SELECT DISTINCT * FROM capacity_feed),
v AS (SELECT * FROM d WHERE (mem_allocable_bytes IS NULL OR mem_allocable_bytes = '' OR regexp_full_match(regexp_replace(mem_allocable_bytes, '^[ \t\r\n\f]+|[ \t\r\n\f]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AND (stg_allocable_bytes IS NULL OR stg_allocable_bytes = '' OR regexp_full_match(regexp_replace(stg_allocable_bytes, '^[ \t\r\n\f]+|[ \t\r\n\f]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AND (vcpu_density IS NULL OR vcpu_density = '' OR regexp_full_match(regexp_replace(vcpu_density, '^[ \t\r\n\f]+|[ \t\r\n\f]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))),
g AS (SELECT cluster_name, export_ts, (CASE WHEN regexp_full_match(regexp_replace(mem_allocable_bytes, '^[ \t\r\n\f]+|[ \t\r\n\f]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(mem_allocable_bytes, '^[ \t\r\n\f]+|[ \t\r\n\f]+$', '', 'g') AS DOUBLE) END) / 1073741824.0 AS m,
             (CASE WHEN regexp_full_match(regexp_replace(stg_allocable_bytes, '^[ \t\r\n\f]+|[ \t\r\n\f]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(stg_allocable_bytes, '^[ \t\r\n\f]+|[ \t\r\n\f]+$', '', 'g') AS DOUBLE) END) / 1073741824.0 AS s FROM v)
SELECT cluster_name, count(DISTINCT export_ts) AS exports, min(m) AS min_mem_gb, max(m) AS max_mem_gb,
       avg(m) AS avg_mem_gb, avg(s) AS avg_stg_gb
FROM g GROUP BY cluster_name
