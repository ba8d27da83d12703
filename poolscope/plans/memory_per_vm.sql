-- Host memory per active VM in each cluster of the inventory join.
WITH inv AS (SELECT h.vcenter, h.cluster_name, h.host_name, h.model, h.cpu_model, h.memory_gb, v.vm_uuid, h.evc, v.vm_name FROM host_hw h JOIN vm_inventory v ON lower(v.host_name) = lower(h.host_name) WHERE v.is_active = 1 AND h.cluster_name IS NOT NULL AND lower(h.cluster_name) NOT LIKE '%esxc%'),
m AS (SELECT cluster_name, count(DISTINCT host_name) AS hosts, sum(memory_gb) AS memory_gb
      FROM (SELECT DISTINCT cluster_name, host_name, memory_gb FROM inv) GROUP BY ALL),
v AS (SELECT cluster_name, count(DISTINCT vm_uuid) AS vms FROM inv GROUP BY ALL)
SELECT m.cluster_name, m.hosts, m.memory_gb, v.vms,
       CASE WHEN v.vms > 0 THEN m.memory_gb / v.vms END AS gb_per_vm
FROM m JOIN v USING (cluster_name)
