-- Distinct hosts per cluster and complete hardware configuration, after dropping repeated uuids.
WITH inv AS (
  SELECT h.vcenter, h.cluster_name, h.host_name, h.model, h.cpu_model, h.memory_gb, v.vm_uuid, h.evc
  FROM host_hw h JOIN vm_inventory v ON lower(v.host_name) = lower(h.host_name)
  WHERE v.is_active = 1 AND h.cluster_name IS NOT NULL AND lower(h.cluster_name) NOT LIKE '%esxc%'
), uu AS (SELECT vm_uuid, count(*) AS n FROM inv GROUP BY vm_uuid),
s AS (SELECT inv.* FROM inv JOIN uu ON inv.vm_uuid IS NOT DISTINCT FROM uu.vm_uuid WHERE uu.n = 1)
SELECT cluster_name, model, cpu_model, memory_gb, count(DISTINCT host_name) AS hosts
FROM s WHERE model IS NOT NULL AND cpu_model IS NOT NULL AND memory_gb IS NOT NULL
GROUP BY ALL
