-- TB-days per bill and month of use; a bill closes three days after its month ends.
WITH placed AS (
  SELECT DISTINCT split_part(lower(host_name), '.', 1) AS host, cluster_name FROM vm_cluster WHERE cluster_name IS NOT NULL
), parts AS (
  SELECT *, count(*) OVER (PARTITION BY host) AS k FROM placed
), months AS (
  SELECT m, m + INTERVAL 1 MONTH + INTERVAL 3 DAY AS closes
  FROM (SELECT unnest(generate_series(TIMESTAMP '2000-01-01', TIMESTAMP '2060-01-01', INTERVAL 1 MONTH)) AS m)
), f AS (
  SELECT DISTINCT * FROM chargeback_fact
), loads AS (
  SELECT loaded_at, min(m) AS open_month FROM (SELECT DISTINCT loaded_at FROM f) JOIN months ON closes >= loaded_at GROUP BY loaded_at
)
SELECT CAST(greatest(date_trunc('month', d.day), l.open_month) AS DATE) AS bill_month,
       CAST(date_trunc('month', d.day) AS DATE) AS usage_month, p.cluster_name, s.tier,
       sum(f.provisioned_mb / 1048576.0 / coalesce(p.k, 1)) AS allocated_tb_days,
       sum(coalesce(f.used_mb, 0) / 1048576.0 / coalesce(p.k, 1)) AS used_tb_days
FROM f JOIN loads l USING (loaded_at) JOIN date_dim d USING (date_tk) JOIN storage_dim s USING (storage_tk)
LEFT JOIN host_dim h ON h.host_tk = f.host_tk
LEFT JOIN parts p ON p.host = split_part(lower(h.host_name), '.', 1)
GROUP BY ALL
