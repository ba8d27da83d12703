-- Per-host VM storage rolled up per cluster base and suffix.
WITH h AS (
  SELECT c.cluster_name, split_part(lower(c.host_name), '.', 1) AS host_name,
         coalesce(CAST(sum(CAST(s.vm_allocated_tb AS DECIMAL(38,10))) AS DOUBLE), 0.0) AS vm_allocated_tb
  FROM vm_cluster c LEFT JOIN vm_storage s ON lower(s.vm_name) = lower(c.vm_name)
  WHERE c.cluster_name IS NOT NULL AND c.host_name IS NOT NULL
  GROUP BY ALL
)
SELECT CASE WHEN strpos(cluster_name, '-') > 0 THEN substr(cluster_name, 1, strpos(cluster_name, '-') - 1) ELSE cluster_name END AS cluster_base,
       CASE WHEN strpos(cluster_name, '-') > 0 THEN substr(cluster_name, strpos(cluster_name, '-') + 1) END AS cluster_suffix,
       count(*) AS hosts, CAST(sum(CAST(vm_allocated_tb AS DECIMAL(38,10))) AS DOUBLE) AS vm_allocated_tb
FROM h GROUP BY ALL
