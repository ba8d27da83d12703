-- Tags on clusters, hosts or VMs that the inventory does not know.
WITH k AS (
  SELECT *, CASE lower(entity_type) WHEN 'clustercomputeresource' THEN 'cluster' WHEN 'hostsystem' THEN 'host'
                                    WHEN 'virtualmachine' THEN 'vm' END AS kind
  FROM tag_assignment
), o AS (
  SELECT * FROM k WHERE
    (kind = 'cluster' AND NOT EXISTS (SELECT 1 FROM host_hw h WHERE h.cluster_name = k.entity)) OR
    (kind = 'host' AND NOT EXISTS (SELECT 1 FROM host_hw h WHERE lower(h.host_name) = lower(k.entity))) OR
    (kind = 'vm' AND NOT EXISTS (SELECT 1 FROM vm_inventory v WHERE v.vm_name = k.entity))
)
SELECT kind, entity, count(*) AS tags, count(DISTINCT tag_name) AS tag_names FROM o GROUP BY ALL
