-- Per-VM storage rows whose VM name placement does not know (ignoring case).
SELECT s.vm_name, s.vm_allocated_tb FROM vm_storage s
WHERE NOT EXISTS (SELECT 1 FROM vm_cluster c WHERE lower(c.vm_name) = lower(s.vm_name))
