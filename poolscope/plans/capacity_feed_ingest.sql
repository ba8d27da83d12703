-- Landed export rows whose numeric text all parses, typed.
SELECT cluster_name, nullif(functionality, '') AS functionality,
       CASE WHEN regexp_full_match(regexp_replace(mem_allocable_bytes, '^[ \t\r\n\f]+|[ \t\r\n\f]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(mem_allocable_bytes, '^[ \t\r\n\f]+|[ \t\r\n\f]+$', '', 'g') AS DOUBLE) END AS mem_allocable_bytes, CASE WHEN regexp_full_match(regexp_replace(stg_allocable_bytes, '^[ \t\r\n\f]+|[ \t\r\n\f]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(stg_allocable_bytes, '^[ \t\r\n\f]+|[ \t\r\n\f]+$', '', 'g') AS DOUBLE) END AS stg_allocable_bytes,
       CASE WHEN regexp_full_match(regexp_replace(vcpu_density, '^[ \t\r\n\f]+|[ \t\r\n\f]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(vcpu_density, '^[ \t\r\n\f]+|[ \t\r\n\f]+$', '', 'g') AS DOUBLE) END AS vcpu_density, datacenter, export_ts
FROM capacity_feed WHERE (mem_allocable_bytes IS NULL OR mem_allocable_bytes = '' OR regexp_full_match(regexp_replace(mem_allocable_bytes, '^[ \t\r\n\f]+|[ \t\r\n\f]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AND (stg_allocable_bytes IS NULL OR stg_allocable_bytes = '' OR regexp_full_match(regexp_replace(stg_allocable_bytes, '^[ \t\r\n\f]+|[ \t\r\n\f]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AND (vcpu_density IS NULL OR vcpu_density = '' OR regexp_full_match(regexp_replace(vcpu_density, '^[ \t\r\n\f]+|[ \t\r\n\f]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
