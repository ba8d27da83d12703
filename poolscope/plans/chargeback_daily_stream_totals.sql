-- Totals per (date, array) over distinct rows loaded within 72 hours after their snapshot day.
WITH d AS (SELECT DISTINCT f.* FROM chargeback_fact f JOIN date_dim dd ON dd.date_tk = f.date_tk
           WHERE epoch_us(f.loaded_at) <= epoch_us(CAST(dd.day + INTERVAL 1 DAY AS TIMESTAMP)) + 72 * 3600e6)
SELECT date_tk, storage_tk, count(*) AS rows, sum(provisioned_mb) / 1048576.0 AS provisioned_tb,
       sum(used_mb) / 1048576.0 AS used_tb
FROM d GROUP BY date_tk, storage_tk
