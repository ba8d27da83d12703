-- Active VMs per cluster by the OS tag on the VM.
WITH os AS (
  SELECT entity AS vm_name, bool_or(lower(tag_name) = 'linux') AS l, bool_or(lower(tag_name) = 'windows') AS w
  FROM tag_assignment WHERE lower(entity_type) = 'virtualmachine' GROUP BY entity
), vms AS (
  SELECT h.cluster_name, v.vm_name FROM host_hw h JOIN vm_inventory v ON lower(v.host_name) = lower(h.host_name)
  WHERE v.is_active = 1 AND h.cluster_name IS NOT NULL AND lower(h.cluster_name) NOT LIKE '%esxc%'
)
SELECT cluster_name,
       CASE WHEN coalesce(l, false) AND coalesce(w, false) THEN 'both' WHEN coalesce(l, false) THEN 'Linux'
            WHEN coalesce(w, false) THEN 'Windows' ELSE 'none' END AS os,
       count(DISTINCT vms.vm_name) AS vms
FROM vms LEFT JOIN os USING (vm_name) GROUP BY ALL
