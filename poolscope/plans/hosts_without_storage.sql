-- Inventory hosts with active VMs but no charged storage on the latest snapshot.
WITH hs AS (
SELECT split_part(lower(h.host_name), '.', 1) AS host_name, s.array_name, s.tier,
       round(f.provisioned_mb / 1048576.0, 4) AS allocated_tb,
       round(f.used_mb / 1048576.0, 4) AS used_tb
FROM chargeback_fact f
JOIN date_dim d ON d.date_tk = f.date_tk
JOIN host_dim h ON h.host_tk = f.host_tk
JOIN storage_dim s ON s.storage_tk = f.storage_tk
WHERE d.latest = 1 AND f.mapped_by_vm = 1
  AND lower(s.family) <> 'svc'
  AND lower(s.microcode_version) NOT LIKE '%ontap%'
  AND lower(s.microcode_version) NOT LIKE '%7-mode%'
), inv AS (
  SELECT h.cluster_name, split_part(lower(h.host_name), '.', 1) AS short_name, v.vm_uuid
  FROM host_hw h JOIN vm_inventory v ON lower(v.host_name) = lower(h.host_name)
  WHERE v.is_active = 1 AND h.cluster_name IS NOT NULL AND lower(h.cluster_name) NOT LIKE '%esxc%'
)
SELECT cluster_name, short_name, count(DISTINCT vm_uuid) AS vms FROM inv
WHERE short_name NOT IN (SELECT host_name FROM hs WHERE host_name IS NOT NULL)
GROUP BY ALL
