-- Newest export's allocable memory and storage as text in GB, two decimals.
WITH n AS (SELECT DISTINCT * FROM capacity_feed WHERE export_ts = (SELECT max(export_ts) FROM capacity_feed)),
v AS (SELECT cluster_name, export_ts, (CASE WHEN regexp_full_match(regexp_replace(mem_allocable_bytes, '^[ \t\r\n\f]+|[ \t\r\n\f]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(mem_allocable_bytes, '^[ \t\r\n\f]+|[ \t\r\n\f]+$', '', 'g') AS DOUBLE) END) AS m, (CASE WHEN regexp_full_match(regexp_replace(stg_allocable_bytes, '^[ \t\r\n\f]+|[ \t\r\n\f]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(stg_allocable_bytes, '^[ \t\r\n\f]+|[ \t\r\n\f]+$', '', 'g') AS DOUBLE) END) AS s
      FROM n WHERE (mem_allocable_bytes IS NULL OR mem_allocable_bytes = '' OR regexp_full_match(regexp_replace(mem_allocable_bytes, '^[ \t\r\n\f]+|[ \t\r\n\f]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AND (stg_allocable_bytes IS NULL OR stg_allocable_bytes = '' OR regexp_full_match(regexp_replace(stg_allocable_bytes, '^[ \t\r\n\f]+|[ \t\r\n\f]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AND (vcpu_density IS NULL OR vcpu_density = '' OR regexp_full_match(regexp_replace(vcpu_density, '^[ \t\r\n\f]+|[ \t\r\n\f]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')))
SELECT cluster_name, export_ts, printf('%.2f', m / 1073741824.0) AS mem_text, printf('%.2f', s / 1073741824.0) AS stg_text
FROM v
