-- Provisioned and used TB per array on the latest snapshot.
WITH f AS (SELECT DISTINCT f.* FROM chargeback_fact f JOIN date_dim d ON d.date_tk = f.date_tk WHERE d.latest = 1),
g AS (SELECT storage_tk, count(DISTINCT host_tk) AS hosts, sum(provisioned_mb) / 1048576.0 AS provisioned_tb,
             sum(used_mb) / 1048576.0 AS used_tb FROM f GROUP BY storage_tk)
SELECT g.storage_tk, s.array_name, s.tier, s.family, g.hosts, g.provisioned_tb, g.used_tb,
       CASE WHEN g.provisioned_tb <> 0 THEN g.used_tb / g.provisioned_tb END AS used_share
FROM g JOIN storage_dim s USING (storage_tk)
