-- Clusters, bases and tiers behind each array of the cluster storage map.
WITH cs AS (
WITH hs AS (
  SELECT split_part(lower(h.host_name), '.', 1) AS host_name, s.array_name, s.tier,
         round(f.provisioned_mb / 1048576.0, 4) AS allocated_tb,
         round(f.used_mb / 1048576.0, 4) AS used_tb
  FROM chargeback_fact f
  JOIN date_dim d ON d.date_tk = f.date_tk
  JOIN host_dim h ON h.host_tk = f.host_tk
  JOIN storage_dim s ON s.storage_tk = f.storage_tk
  WHERE d.latest = 1 AND f.mapped_by_vm = 1 AND lower(s.family) <> 'svc'
    AND lower(s.microcode_version) NOT LIKE '%ontap%' AND lower(s.microcode_version) NOT LIKE '%7-mode%'
)
SELECT DISTINCT
  CASE WHEN strpos(v.cluster_name, '-') > 0 THEN substr(v.cluster_name, 1, strpos(v.cluster_name, '-') - 1) ELSE v.cluster_name END AS cluster_base,
  CASE WHEN strpos(v.cluster_name, '-') > 0 THEN substr(v.cluster_name, strpos(v.cluster_name, '-') + 1) END AS cluster_suffix,
  hs.allocated_tb, hs.used_tb, hs.array_name, hs.tier, '01.31.2024' AS date_update
FROM vm_cluster v JOIN hs ON hs.host_name = split_part(lower(v.host_name), '.', 1)
)
SELECT array_name, count(DISTINCT (cluster_base, cluster_suffix)) AS clusters, count(DISTINCT cluster_base) AS bases,
       count(DISTINCT tier) AS tiers
FROM cs GROUP BY array_name
