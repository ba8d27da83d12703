-- Used TB per array on the latest snapshot and 30 days before.
WITH t AS (SELECT f.storage_tk, d.day, count(*) AS rows, sum(f.provisioned_mb) / 1048576.0 AS provisioned_tb, sum(f.used_mb) / 1048576.0 AS used_tb FROM (SELECT DISTINCT * FROM chargeback_fact) f JOIN date_dim d ON d.date_tk = f.date_tk WHERE f.storage_tk IN (SELECT storage_tk FROM storage_dim) GROUP BY f.storage_tk, d.day),
L AS (SELECT max(day) AS l FROM date_dim WHERE latest = 1),
g AS (SELECT storage_tk,
             max(CASE WHEN day = (SELECT l FROM L) THEN used_tb END) AS used_tb_latest,
             max(CASE WHEN day = (SELECT l FROM L) - INTERVAL 30 DAY THEN used_tb END) AS used_tb_before
      FROM t WHERE day = (SELECT l FROM L) OR day = (SELECT l FROM L) - INTERVAL 30 DAY GROUP BY storage_tk)
SELECT storage_tk, used_tb_latest, used_tb_before, used_tb_latest - used_tb_before AS growth_tb,
       CASE WHEN used_tb_before <> 0 THEN (used_tb_latest - used_tb_before) / used_tb_before END AS growth_share
FROM g
