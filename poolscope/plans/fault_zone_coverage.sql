-- Tagged clusters per site by fault zone coverage.
WITH t AS (SELECT CASE WHEN strpos(entity, '-') > 0 THEN substr(entity, 1, strpos(entity, '-') - 1) ELSE entity END AS cluster_base, max(CASE WHEN lower(tag_name) = 'fz1' THEN tag_name END) AS fz1, max(CASE WHEN lower(tag_name) = 'fz2' THEN tag_name END) AS fz2, max(CASE WHEN lower(tag_name) = 'linux' THEN tag_name END) AS linux, max(CASE WHEN lower(tag_name) = 'windows' THEN tag_name END) AS windows, CASE WHEN strpos(entity, '-') > 0 THEN substr(entity, strpos(entity, '-') + 1) END AS cluster_suffix FROM tag_assignment WHERE lower(entity_type) = 'clustercomputeresource' GROUP BY entity)
SELECT CASE WHEN substr(cluster_base, 1, 2) IN ('KC', 'LS') THEN substr(cluster_base, 1, 2) ELSE 'other' END AS location,
       CASE WHEN fz1 IS NOT NULL AND fz2 IS NOT NULL THEN 'both' WHEN fz1 IS NOT NULL THEN 'FZ1'
            WHEN fz2 IS NOT NULL THEN 'FZ2' ELSE 'none' END AS fault_zone,
       count(*) AS clusters
FROM t GROUP BY ALL
