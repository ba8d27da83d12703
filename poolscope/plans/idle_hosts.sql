-- Inventory hosts with no active VM record, and their inactive records.
WITH hosts AS (SELECT DISTINCT vcenter, cluster_name, host_name FROM host_hw)
SELECT h.vcenter, h.cluster_name, h.host_name,
       (SELECT count(*) FROM vm_inventory v WHERE lower(v.host_name) = lower(h.host_name) AND v.is_active = 0) AS vms_inactive
FROM hosts h
WHERE NOT EXISTS (SELECT 1 FROM vm_inventory v WHERE lower(v.host_name) = lower(h.host_name) AND v.is_active = 1)
