-- Daily provisioned and used TB per array over the whole history.
SELECT f.storage_tk, d.day, count(*) AS rows, sum(f.provisioned_mb) / 1048576.0 AS provisioned_tb, sum(f.used_mb) / 1048576.0 AS used_tb FROM (SELECT DISTINCT * FROM chargeback_fact) f JOIN date_dim d ON d.date_tk = f.date_tk WHERE f.storage_tk IN (SELECT storage_tk FROM storage_dim) GROUP BY f.storage_tk, d.day
