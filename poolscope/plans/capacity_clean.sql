-- Newest capacity export, distinct, parseable rows only, bytes in GB rounded half to even.
WITH newest AS (
  SELECT DISTINCT * FROM capacity_feed WHERE export_ts = (SELECT max(export_ts) FROM capacity_feed)
), trimmed AS (
  SELECT *,
    regexp_replace(mem_allocable_bytes, '^[ \t\r\n\f]+|[ \t\r\n\f]+$', '', 'g') AS m,
    regexp_replace(stg_allocable_bytes, '^[ \t\r\n\f]+|[ \t\r\n\f]+$', '', 'g') AS s,
    regexp_replace(vcpu_density, '^[ \t\r\n\f]+|[ \t\r\n\f]+$', '', 'g') AS v
  FROM newest
), ok AS (
  SELECT * FROM trimmed
  WHERE (mem_allocable_bytes IS NULL OR mem_allocable_bytes = '' OR regexp_full_match(m, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
    AND (stg_allocable_bytes IS NULL OR stg_allocable_bytes = '' OR regexp_full_match(s, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
    AND (vcpu_density IS NULL OR vcpu_density = '' OR regexp_full_match(v, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
)
SELECT nullif(cluster_name, '') AS cluster_name,
       nullif(functionality, '') AS functionality,
       round_even(CAST(nullif(m, '') AS DOUBLE) / 1073741824.0, 2) AS mem_allocable_gb,
       round_even(CAST(nullif(s, '') AS DOUBLE) / 1073741824.0, 2) AS stg_allocable_gb,
       CAST(nullif(v, '') AS DOUBLE) AS vcpu_density,
       nullif(datacenter, '') AS datacenter,
       CASE WHEN strpos(nullif(cluster_name, ''), '-') > 0 THEN substr(cluster_name, 1, strpos(cluster_name, '-') - 1) ELSE nullif(cluster_name, '') END AS cluster_base,
       CASE WHEN strpos(nullif(cluster_name, ''), '-') > 0 THEN substr(cluster_name, strpos(cluster_name, '-') + 1) END AS cluster_suffix,
       export_ts
FROM ok
