-- Rows per snapshot day, late loads (over 48 hours after the day ended) and the greatest delay.
WITH r AS (
  SELECT d.day, (epoch_us(f.loaded_at) - epoch_us(CAST(d.day + INTERVAL 1 DAY AS TIMESTAMP))) / 3600e6 AS h
  FROM chargeback_fact f JOIN date_dim d ON d.date_tk = f.date_tk
)
SELECT day, count(*) AS rows, count(*) FILTER (WHERE h > 48) AS late_rows, max(h) AS max_delay_hours FROM r GROUP BY day
