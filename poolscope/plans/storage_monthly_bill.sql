-- TB-days per month, cluster and tier; a host in k clusters charges each a k-th part.
WITH placed AS (
  SELECT DISTINCT split_part(lower(host_name), '.', 1) AS host, cluster_name FROM vm_cluster WHERE cluster_name IS NOT NULL
), parts AS (
  SELECT *, count(*) OVER (PARTITION BY host) AS k FROM placed
), f AS (SELECT DISTINCT * FROM chargeback_fact)
SELECT CAST(date_trunc('month', d.day) AS DATE) AS month, p.cluster_name, s.tier,
       sum(f.provisioned_mb / 1048576.0 / coalesce(p.k, 1)) AS allocated_tb_days,
       sum(coalesce(f.used_mb, 0) / 1048576.0 / coalesce(p.k, 1)) AS used_tb_days
FROM f JOIN date_dim d USING (date_tk) JOIN storage_dim s USING (storage_tk)
LEFT JOIN host_dim h ON h.host_tk = f.host_tk
LEFT JOIN parts p ON p.host = split_part(lower(h.host_name), '.', 1)
GROUP BY ALL
