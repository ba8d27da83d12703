-- Per cluster name, the distinct rows of its newest export.
SELECT DISTINCT f.* FROM capacity_feed f
WHERE f.export_ts = (SELECT max(g.export_ts) FROM capacity_feed g WHERE g.cluster_name = f.cluster_name)
