-- Inventory clusters with no fault-zone tag.
SELECT vcenter, cluster_name, count(DISTINCT lower(host_name)) AS hosts
FROM host_hw h
WHERE cluster_name IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM tag_assignment t WHERE t.entity = h.cluster_name
    AND lower(t.entity_type) = 'clustercomputeresource' AND lower(t.tag_name) IN ('fz1', 'fz2'))
GROUP BY ALL
