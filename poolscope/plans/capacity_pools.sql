-- uses: cluster_vm_density, capacity_clean, cluster_tags, storage_by_tier
-- One row per in-scope cluster name with its compute, free capacity, fault zone and storage.
, names AS (
  SELECT cluster_name FROM host_hw UNION SELECT cluster_name FROM capacity_clean UNION SELECT cluster_name FROM vm_cluster
), free AS (
  SELECT cluster_name, sum(mem_allocable_gb) AS mem_allocable_gb, sum(stg_allocable_gb) AS stg_allocable_gb
  FROM capacity_clean GROUP BY cluster_name
), zones AS (
  SELECT concat_ws('-', cluster_base, cluster_suffix) AS cluster_name,
         CASE WHEN fz1 IS NOT NULL AND fz2 IS NOT NULL THEN 'both' WHEN fz1 IS NOT NULL THEN 'FZ1'
              WHEN fz2 IS NOT NULL THEN 'FZ2' ELSE 'none' END AS fault_zone
  FROM cluster_tags
), behind AS (
  SELECT concat_ws('-', cluster_base, cluster_suffix) AS cluster_name, count(DISTINCT array_name) AS arrays,
         list_sort(list(DISTINCT tier) FILTER (WHERE tier IS NOT NULL)) AS tiers,
         sum(allocated_tb) AS allocated_tb, sum(used_tb) AS used_tb
  FROM storage_by_tier WHERE cluster_base IS NOT NULL GROUP BY 1
)
SELECT cluster_name, coalesce(d.hosts, 0) AS hosts, coalesce(d.vms, 0) AS vms, mem_allocable_gb, stg_allocable_gb,
       coalesce(fault_zone, 'none') AS fault_zone, coalesce(arrays, 0) AS arrays, coalesce(tiers, []) AS tiers,
       allocated_tb, used_tb
FROM names LEFT JOIN cluster_vm_density d USING (cluster_name) LEFT JOIN free USING (cluster_name)
LEFT JOIN zones USING (cluster_name) LEFT JOIN behind USING (cluster_name)
WHERE cluster_name IS NOT NULL AND lower(cluster_name) NOT LIKE '%esxc%'
  AND split_part(cluster_name, '-', 1) NOT IN ('Templates', 'templates', 'KC2', 'Compute', 'NSX', 'VIO', 'LSSSA2',
                                               'Maint temp', 'Maintenance02', 'Maintenance101', 'Maintenance102')
