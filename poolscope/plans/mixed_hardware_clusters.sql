-- Clusters whose active hosts span two or more complete hardware configurations.
WITH inv AS (
  SELECT h.cluster_name, h.host_name, h.model, h.cpu_model, h.memory_gb, v.vm_uuid
  FROM host_hw h JOIN vm_inventory v ON lower(v.host_name) = lower(h.host_name)
  WHERE v.is_active = 1 AND h.cluster_name IS NOT NULL AND lower(h.cluster_name) NOT LIKE '%esxc%'
), uu AS (SELECT vm_uuid, count(*) AS n FROM inv GROUP BY vm_uuid),
s AS (SELECT inv.* FROM inv JOIN uu ON inv.vm_uuid IS NOT DISTINCT FROM uu.vm_uuid WHERE uu.n = 1),
cfg AS (SELECT cluster_name, model, cpu_model, memory_gb, count(DISTINCT host_name) AS hosts
        FROM s WHERE model IS NOT NULL AND cpu_model IS NOT NULL AND memory_gb IS NOT NULL GROUP BY ALL)
SELECT cluster_name, count(*) AS configs, sum(hosts) AS hosts, max(hosts) AS top_hosts,
       list_sort(list_distinct(list(model || '|' || cpu_model || '|' ||
         CASE WHEN memory_gb = floor(memory_gb) THEN CAST(CAST(memory_gb AS BIGINT) AS VARCHAR) ELSE CAST(memory_gb AS VARCHAR) END))) AS configurations
FROM cfg GROUP BY cluster_name HAVING count(*) >= 2
