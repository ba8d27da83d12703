-- VM storage summed per cluster and short host over placement paired with per-VM storage.
SELECT c.cluster_name, split_part(lower(c.host_name), '.', 1) AS host_name,
       coalesce(CAST(sum(CAST(s.vm_allocated_tb AS DECIMAL(38,10))) AS DOUBLE), 0.0) AS vm_allocated_tb
FROM vm_cluster c LEFT JOIN vm_storage s ON lower(s.vm_name) = lower(c.vm_name)
WHERE c.cluster_name IS NOT NULL AND c.host_name IS NOT NULL
GROUP BY ALL
