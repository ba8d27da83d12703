-- Days whose change of used TB per volume lies more than 3 standard deviations from the object's mean.
WITH f AS (SELECT DISTINCT * FROM chargeback_fact WHERE used_mb IS NOT NULL),
daily AS (
  SELECT 'array' AS kind, storage_tk AS key, d.day, count(*) AS volumes, sum(used_mb) / 1048576.0 AS used_tb
  FROM f JOIN date_dim d USING (date_tk) GROUP BY storage_tk, d.day
  UNION ALL
  SELECT 'host', host_tk, d.day, count(*), sum(used_mb) / 1048576.0
  FROM f JOIN date_dim d USING (date_tk) GROUP BY host_tk, d.day
), names AS (
  SELECT 'array' AS kind, storage_tk AS key, array_name AS name FROM storage_dim
  UNION ALL SELECT 'host', host_tk, host_name FROM host_dim
), v AS (SELECT *, used_tb / volumes AS tb_per_volume FROM daily),
c AS (
  SELECT *, (tb_per_volume - lag(tb_per_volume) OVER w) / date_diff('day', lag(day) OVER w, day) AS daily_change_tb
  FROM v WINDOW w AS (PARTITION BY kind, key ORDER BY day)
), s AS (
  SELECT *, avg(daily_change_tb) OVER (PARTITION BY kind, key) AS m,
         stddev_samp(daily_change_tb) OVER (PARTITION BY kind, key) AS sd,
         count(daily_change_tb) OVER (PARTITION BY kind, key) AS n FROM c
)
SELECT kind, key, name, day, volumes, used_tb, tb_per_volume, daily_change_tb, (daily_change_tb - m) / sd AS zscore
FROM s LEFT JOIN names USING (kind, key) WHERE n >= 10 AND sd > 0 AND abs((daily_change_tb - m) / sd) > 3
