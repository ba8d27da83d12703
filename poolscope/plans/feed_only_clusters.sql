-- Newest-export clusters the host inventory does not know.
SELECT cluster_name, min(datacenter) AS datacenter FROM capacity_feed f
WHERE export_ts = (SELECT max(export_ts) FROM capacity_feed)
  AND NOT EXISTS (SELECT 1 FROM host_hw h WHERE h.cluster_name = f.cluster_name)
GROUP BY cluster_name
