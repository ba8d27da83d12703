-- VM records whose host the host inventory does not list.
SELECT * FROM vm_inventory v
WHERE v.host_name IS NULL OR NOT EXISTS (SELECT 1 FROM host_hw h WHERE lower(h.host_name) = lower(v.host_name))
