-- Per (vcenter, cluster, EVC) audit over inventory rows with a unique vm_uuid.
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
