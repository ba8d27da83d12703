-- Hosts whose own fault zone is not among their cluster's zones.
WITH hz AS (SELECT DISTINCT entity AS host_name, upper(tag_name) AS host_zone FROM tag_assignment
            WHERE lower(entity_type) = 'hostsystem' AND lower(tag_name) IN ('fz1', 'fz2')),
cz AS (SELECT entity AS cluster_name, list_sort(list_distinct(list(upper(tag_name)))) AS zones FROM tag_assignment
       WHERE lower(entity_type) = 'clustercomputeresource' AND lower(tag_name) IN ('fz1', 'fz2') GROUP BY entity),
h AS (SELECT DISTINCT cluster_name, host_name FROM host_hw WHERE cluster_name IS NOT NULL)
SELECT h.cluster_name, h.host_name, hz.host_zone, array_to_string(cz.zones, ',') AS cluster_zones
FROM h JOIN hz USING (host_name) JOIN cz USING (cluster_name)
WHERE NOT list_contains(cz.zones, hz.host_zone)
