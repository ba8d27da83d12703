-- Clusters seen in earlier exports but missing from the newest.
SELECT cluster_name, max(export_ts) AS last_seen, count(DISTINCT export_ts) AS exports_seen
FROM capacity_feed GROUP BY cluster_name HAVING max(export_ts) < (SELECT max(export_ts) FROM capacity_feed)
