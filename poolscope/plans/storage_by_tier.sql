-- TB per cluster, array and tier over distinct (cluster, host) placements.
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
), p AS (
  SELECT DISTINCT cluster_name, split_part(lower(host_name), '.', 1) AS host_key FROM vm_cluster
)
SELECT CASE WHEN strpos(p.cluster_name, '-') > 0 THEN substr(p.cluster_name, 1, strpos(p.cluster_name, '-') - 1) ELSE p.cluster_name END AS cluster_base,
       CASE WHEN strpos(p.cluster_name, '-') > 0 THEN substr(p.cluster_name, strpos(p.cluster_name, '-') + 1) END AS cluster_suffix,
       hs.array_name, hs.tier, CAST(sum(CAST(hs.allocated_tb AS DECIMAL(38,4))) AS DOUBLE) AS allocated_tb,
       CAST(sum(CAST(hs.used_tb AS DECIMAL(38,4))) AS DOUBLE) AS used_tb
FROM p JOIN hs ON hs.host_name = p.host_key
GROUP BY ALL
