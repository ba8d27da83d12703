-- uses: storage_daily_trend
-- Per array, the split of its days into two levels that removes the most variance.
, d AS (
  SELECT storage_tk, used_tb, lead(day) OVER w AS shift_day, row_number() OVER w AS k, sum(used_tb) OVER w AS so_far,
         count(*) OVER a AS n, sum(used_tb) OVER a AS total
  FROM storage_daily_trend WHERE used_tb IS NOT NULL
  WINDOW w AS (PARTITION BY storage_tk ORDER BY day), a AS (PARTITION BY storage_tk)
), s AS (
  SELECT *, pow(n * so_far - k * total, 2) / (n * k * (n - k)) AS removed,
         sum(pow(used_tb - total / n, 2)) OVER (PARTITION BY storage_tk) AS spread
  FROM d
)
SELECT storage_tk, shift_day, k AS days_before, n - k AS days_after, so_far / k AS used_tb_before,
       (total - so_far) / (n - k) AS used_tb_after, removed / spread AS explained
FROM s WHERE k < n AND removed > 0
QUALIFY row_number() OVER (PARTITION BY storage_tk ORDER BY removed DESC, shift_day) = 1
