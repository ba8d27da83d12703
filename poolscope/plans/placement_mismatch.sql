-- Active VMs whose short host differs between inventory and placement.
SELECT DISTINCT v.vm_name, split_part(lower(v.host_name), '.', 1) AS inventory_host,
       split_part(lower(c.host_name), '.', 1) AS placement_host
FROM vm_inventory v JOIN vm_cluster c ON c.vm_name = v.vm_name
WHERE v.is_active = 1
  AND split_part(lower(v.host_name), '.', 1) IS DISTINCT FROM split_part(lower(c.host_name), '.', 1)
