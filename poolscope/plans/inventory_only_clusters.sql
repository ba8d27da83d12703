-- Inventory clusters absent from the newest export.
SELECT cluster_name, count(DISTINCT lower(host_name)) AS hosts, count(DISTINCT vcenter) AS vcenters
FROM host_hw h WHERE cluster_name IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM capacity_feed f WHERE f.cluster_name = h.cluster_name
    AND f.export_ts = (SELECT max(export_ts) FROM capacity_feed))
GROUP BY cluster_name
