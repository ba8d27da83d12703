-- Used TB forecast 30 days past the latest snapshot from a 60-day least-squares line.
WITH t AS (SELECT f.storage_tk, d.day, count(*) AS rows, sum(f.provisioned_mb) / 1048576.0 AS provisioned_tb, sum(f.used_mb) / 1048576.0 AS used_tb FROM (SELECT DISTINCT * FROM chargeback_fact) f JOIN date_dim d ON d.date_tk = f.date_tk WHERE f.storage_tk IN (SELECT storage_tk FROM storage_dim) GROUP BY f.storage_tk, d.day),
L AS (SELECT max(day) AS l FROM date_dim WHERE latest = 1),
p AS (SELECT storage_tk, CAST(datediff('day', (SELECT l FROM L) - INTERVAL 59 DAY, day) AS DOUBLE) AS x, used_tb AS y
      FROM t WHERE day BETWEEN (SELECT l FROM L) - INTERVAL 59 DAY AND (SELECT l FROM L)),
f AS (SELECT storage_tk, count(*) AS points, regr_slope(y, x) AS b, regr_intercept(y, x) AS a FROM p
      GROUP BY storage_tk HAVING count(DISTINCT x) >= 2)
SELECT storage_tk, points, b AS slope_tb_per_day, a + b * (59 + 30) AS forecast_tb FROM f
