-- Cluster tag rows with both fault zones or both operating systems.
WITH t AS (SELECT CASE WHEN strpos(entity, '-') > 0 THEN substr(entity, 1, strpos(entity, '-') - 1) ELSE entity END AS cluster_base, max(CASE WHEN lower(tag_name) = 'fz1' THEN tag_name END) AS fz1, max(CASE WHEN lower(tag_name) = 'fz2' THEN tag_name END) AS fz2, max(CASE WHEN lower(tag_name) = 'linux' THEN tag_name END) AS linux, max(CASE WHEN lower(tag_name) = 'windows' THEN tag_name END) AS windows, CASE WHEN strpos(entity, '-') > 0 THEN substr(entity, strpos(entity, '-') + 1) END AS cluster_suffix FROM tag_assignment WHERE lower(entity_type) = 'clustercomputeresource' GROUP BY entity)
SELECT CASE WHEN cluster_suffix IS NULL THEN cluster_base ELSE cluster_base || '-' || cluster_suffix END AS entity,
       CASE WHEN fz1 IS NOT NULL AND fz2 IS NOT NULL AND linux IS NOT NULL AND windows IS NOT NULL THEN 'both'
            WHEN fz1 IS NOT NULL AND fz2 IS NOT NULL THEN 'fault_zone' ELSE 'os' END AS conflict
FROM t WHERE (fz1 IS NOT NULL AND fz2 IS NOT NULL) OR (linux IS NOT NULL AND windows IS NOT NULL)
