-- Gaps between successive charged days of each host and array.
WITH d AS (SELECT host_tk, storage_tk, day, sum(provisioned_mb) / 1048576.0 AS tb
           FROM (SELECT DISTINCT * FROM chargeback_fact) JOIN date_dim USING (date_tk) GROUP BY ALL),
n AS (SELECT *, lead(day) OVER (PARTITION BY host_tk, storage_tk ORDER BY day) AS next FROM d)
SELECT host_tk, storage_tk, CAST(day + 1 AS DATE) AS first_missing, CAST(next - 1 AS DATE) AS last_missing,
       next - day - 1 AS days, tb AS allocated_tb_before
FROM n WHERE next - day > 1
