-- Per vcenter: clusters, hosts, distinct active VMs on its hosts, configurations, hosts without memory.
WITH h AS (SELECT *, lower(host_name) AS hk FROM host_hw),
p AS (SELECT vcenter, count(DISTINCT cluster_name) AS clusters, count(DISTINCT hk) AS hosts,
             count(DISTINCT CASE WHEN model IS NOT NULL AND cpu_model IS NOT NULL AND memory_gb IS NOT NULL
                                 THEN (model, cpu_model, memory_gb) END) AS configs,
             count(DISTINCT CASE WHEN memory_gb = 0 OR memory_gb IS NULL THEN hk END) AS hosts_without_memory
      FROM h GROUP BY vcenter),
a AS (SELECT x.vcenter, count(DISTINCT v.vm_uuid) AS active_vms
      FROM (SELECT DISTINCT vcenter, hk FROM h) x JOIN vm_inventory v ON lower(v.host_name) = x.hk
      WHERE v.is_active = 1 AND v.vm_uuid IS NOT NULL GROUP BY x.vcenter)
SELECT p.vcenter, p.clusters, p.hosts, coalesce(a.active_vms, 0) AS active_vms, p.configs, p.hosts_without_memory
FROM p LEFT JOIN a USING (vcenter)
