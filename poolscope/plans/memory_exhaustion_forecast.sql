-- Days until allocable memory reaches zero on each cluster's least-squares line.
WITH d AS (SELECT DISTINCT * FROM capacity_feed), multi AS (SELECT DISTINCT cluster_name FROM (SELECT cluster_name, export_ts, count(*) AS n FROM d GROUP BY ALL) WHERE n > 1), s AS (SELECT * FROM d WHERE cluster_name NOT IN (SELECT cluster_name FROM multi)),
p AS (SELECT cluster_name,
             (epoch_us(export_ts) - epoch_us((SELECT min(export_ts) FROM capacity_feed))) / 86400e6 AS x,
             (CASE WHEN regexp_full_match(regexp_replace(mem_allocable_bytes, '^[ \t\r\n\f]+|[ \t\r\n\f]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(mem_allocable_bytes, '^[ \t\r\n\f]+|[ \t\r\n\f]+$', '', 'g') AS DOUBLE) END) / 1073741824.0 AS y FROM s),
f AS (SELECT cluster_name, count(*) AS points, regr_slope(y, x) AS b, regr_intercept(y, x) AS a, max(x) AS xn
      FROM p WHERE y IS NOT NULL GROUP BY cluster_name HAVING count(*) >= 3)
SELECT cluster_name, points, b AS slope_gb_per_day, CASE WHEN b < 0 THEN -a / b - xn END AS days_to_zero FROM f
