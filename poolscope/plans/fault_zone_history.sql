-- VMs per fault zone and collection, with crossings since each VM was last seen.
WITH z AS (SELECT entity, CASE WHEN count(DISTINCT lower(tag_name)) = 2 THEN 'both' ELSE upper(min(tag_name)) END AS zone
           FROM tag_assignment WHERE lower(entity_type) = 'clustercomputeresource' AND lower(tag_name) IN ('fz1', 'fz2')
           GROUP BY entity),
s AS (SELECT vm_name, collected_at, k, cluster_name, row_number() OVER w AS n
      FROM (SELECT DISTINCT vm_name, collected_at, nullif(split_part(lower(host_name), '.', 1), 'n/a') AS k, cluster_name FROM vm_placement_log)
      WINDOW w AS (PARTITION BY vm_name, collected_at ORDER BY k NULLS FIRST, cluster_name NULLS FIRST)),
v AS (SELECT vm_name, collected_at, coalesce(zone, 'none') AS zone FROM s LEFT JOIN z ON entity = cluster_name WHERE n = 1),
b AS (SELECT *, lag(zone) OVER (PARTITION BY vm_name ORDER BY collected_at) AS was FROM v),
u AS (SELECT collected_at, zone AS fault_zone, 1 AS vms, (was <> zone)::INT AS came_in, 0 AS went_out FROM b
      UNION ALL SELECT collected_at, was, 0, 0, 1 FROM b WHERE was <> zone)
SELECT collected_at, fault_zone, sum(vms) AS vms, coalesce(sum(came_in), 0) AS came_in, sum(went_out) AS went_out
FROM u GROUP BY ALL
