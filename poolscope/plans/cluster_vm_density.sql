-- Active VMs per host for each cluster of the inventory join.
WITH inv AS (SELECT h.vcenter, h.cluster_name, h.host_name, h.model, h.cpu_model, h.memory_gb, v.vm_uuid, h.evc, v.vm_name FROM host_hw h JOIN vm_inventory v ON lower(v.host_name) = lower(h.host_name) WHERE v.is_active = 1 AND h.cluster_name IS NOT NULL AND lower(h.cluster_name) NOT LIKE '%esxc%'),
ph AS (SELECT cluster_name, host_name, count(DISTINCT vm_uuid) AS n FROM inv GROUP BY ALL),
c AS (SELECT cluster_name, count(*) AS hosts, max(n) AS max_vms_on_host FROM ph GROUP BY ALL),
v AS (SELECT cluster_name, count(DISTINCT vm_uuid) AS vms FROM inv GROUP BY ALL)
SELECT c.cluster_name, c.hosts, v.vms, v.vms / c.hosts AS vms_per_host, c.max_vms_on_host
FROM c JOIN v USING (cluster_name)
