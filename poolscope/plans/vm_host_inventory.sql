-- Active VMs with their host's hardware; clusters containing ESXC (any case) left out.
SELECT h.vcenter, h.cluster_name, h.host_name, h.model, h.cpu_model, h.memory_gb, v.vm_uuid, h.evc
FROM host_hw h
JOIN vm_inventory v ON lower(v.host_name) = lower(h.host_name)
WHERE v.is_active = 1
  AND h.cluster_name IS NOT NULL
  AND lower(h.cluster_name) NOT LIKE '%esxc%'
