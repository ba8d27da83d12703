-- Newest capacity export joined to the audit and the cluster tags by base name.
WITH audit AS (
WITH inv AS (
  SELECT h.vcenter, h.cluster_name, h.host_name, h.model, h.cpu_model, h.memory_gb, v.vm_uuid, h.evc
  FROM host_hw h JOIN vm_inventory v ON lower(v.host_name) = lower(h.host_name)
  WHERE v.is_active = 1 AND h.cluster_name IS NOT NULL AND lower(h.cluster_name) NOT LIKE '%esxc%'
), uu AS (
  SELECT vm_uuid, count(*) AS n FROM inv GROUP BY vm_uuid
), s AS (
  SELECT inv.* FROM inv JOIN uu ON inv.vm_uuid IS NOT DISTINCT FROM uu.vm_uuid WHERE uu.n = 1
), grain AS (
  SELECT DISTINCT vcenter, cluster_name, evc FROM s
  WHERE vcenter IS NOT NULL AND cluster_name IS NOT NULL AND evc IS NOT NULL
), sizes AS (
  SELECT cluster_name, count(DISTINCT host_name) AS host_count, count(vm_uuid) AS vm_count
  FROM s GROUP BY cluster_name
), cfg AS (
  SELECT cluster_name, model, cpu_model, memory_gb FROM s
  WHERE model IS NOT NULL AND cpu_model IS NOT NULL AND memory_gb IS NOT NULL
  GROUP BY cluster_name, model, cpu_model, memory_gb
), ranked AS (
  SELECT *, count(*) OVER (PARTITION BY cluster_name) AS config_count,
         row_number() OVER (PARTITION BY cluster_name ORDER BY cpu_model DESC, memory_gb DESC, model ASC) AS rn
  FROM cfg
), joined AS (
  SELECT g.vcenter, g.cluster_name, g.evc, z.host_count, z.vm_count,
         r.config_count, r.model, r.cpu_model, r.memory_gb,
         CASE WHEN strpos(g.cluster_name, '-') > 0 THEN substr(g.cluster_name, 1, strpos(g.cluster_name, '-') - 1) ELSE g.cluster_name END AS cluster_base,
         CASE WHEN strpos(g.cluster_name, '-') > 0 THEN substr(g.cluster_name, strpos(g.cluster_name, '-') + 1) END AS cluster_suffix
  FROM grain g
  LEFT JOIN sizes z ON z.cluster_name = g.cluster_name
  LEFT JOIN (SELECT * FROM ranked WHERE rn = 1) r ON r.cluster_name = g.cluster_name
)
SELECT vcenter, cluster_base, CAST(config_count AS BIGINT) AS config_count, cluster_suffix, model, cpu_model,
       memory_gb, CAST(host_count AS BIGINT) AS host_count, CAST(vm_count AS BIGINT) AS vm_count, evc
FROM joined
WHERE cluster_base NOT IN ('Templates', 'templates', 'KC2', 'Compute', 'NSX', 'VIO', 'LSSSA2',
                           'Maint temp', 'Maintenance02', 'Maintenance101', 'Maintenance102')
),
cap AS (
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
),
tags AS (
WITH t AS (
  SELECT entity, tag_name FROM tag_assignment WHERE lower(entity_type) = 'clustercomputeresource'
), w AS (
  SELECT entity,
         max(CASE WHEN lower(tag_name) = 'fz1' THEN tag_name END) AS fz1,
         max(CASE WHEN lower(tag_name) = 'fz2' THEN tag_name END) AS fz2,
         max(CASE WHEN lower(tag_name) = 'linux' THEN tag_name END) AS linux,
         max(CASE WHEN lower(tag_name) = 'windows' THEN tag_name END) AS windows
  FROM t GROUP BY entity
)
SELECT CASE WHEN strpos(entity, '-') > 0 THEN substr(entity, 1, strpos(entity, '-') - 1) ELSE entity END AS cluster_base,
       fz1, fz2, linux, windows,
       CASE WHEN strpos(entity, '-') > 0 THEN substr(entity, strpos(entity, '-') + 1) END AS cluster_suffix
FROM w
)
SELECT CASE WHEN substr(c.cluster_base, 1, 2) IN ('KC', 'LS') THEN substr(c.cluster_base, 1, 2) ELSE 'other' END AS location,
       a.vcenter, c.cluster_base, a.cluster_suffix, a.config_count, c.functionality, a.model, a.cpu_model,
       a.memory_gb, a.host_count, a.vm_count, c.stg_allocable_gb, c.mem_allocable_gb, c.vcpu_density, a.evc,
       CAST(floor(CASE WHEN a.memory_gb <> 0 THEN c.mem_allocable_gb / a.memory_gb END) AS BIGINT) AS extra_hosts,
       t.linux, t.windows, t.fz1, t.fz2, '2024-01-31' AS date_update, c.datacenter AS dc
FROM cap c
LEFT JOIN audit a ON a.cluster_base = c.cluster_base
LEFT JOIN tags t ON t.cluster_base = c.cluster_base
