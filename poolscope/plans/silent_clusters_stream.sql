-- Silences of more than 36 hours between a cluster's exports, or up to the newest export of any.
WITH seen AS (
  SELECT DISTINCT cluster_name, export_ts FROM capacity_feed
), n AS (
  SELECT *, lead(export_ts) OVER (PARTITION BY cluster_name ORDER BY export_ts) AS back_at FROM seen
)
SELECT cluster_name, export_ts AS last_seen, export_ts + INTERVAL 36 HOUR AS alert_at, back_at
FROM n WHERE coalesce(back_at, (SELECT max(export_ts) FROM capacity_feed)) > export_ts + INTERVAL 36 HOUR
