-- Per array: clusters it serves by fault zone, and whether it reaches both zones.
WITH cs AS (
WITH hs AS (
  SELECT split_part(lower(h.host_name), '.', 1) AS host_name, s.array_name, s.tier,
         round(f.provisioned_mb / 1048576.0, 4) AS allocated_tb,
         round(f.used_mb / 1048576.0, 4) AS used_tb
  FROM chargeback_fact f
  JOIN date_dim d ON d.date_tk = f.date_tk
  JOIN host_dim h ON h.host_tk = f.host_tk
  JOIN storage_dim s ON s.storage_tk = f.storage_tk
  WHERE d.latest = 1 AND f.mapped_by_vm = 1 AND lower(s.family) <> 'svc'
    AND lower(s.microcode_version) NOT LIKE '%ontap%' AND lower(s.microcode_version) NOT LIKE '%7-mode%'
)
SELECT DISTINCT
  CASE WHEN strpos(v.cluster_name, '-') > 0 THEN substr(v.cluster_name, 1, strpos(v.cluster_name, '-') - 1) ELSE v.cluster_name END AS cluster_base,
  CASE WHEN strpos(v.cluster_name, '-') > 0 THEN substr(v.cluster_name, strpos(v.cluster_name, '-') + 1) END AS cluster_suffix,
  hs.allocated_tb, hs.used_tb, hs.array_name, hs.tier, '01.31.2024' AS date_update
FROM vm_cluster v JOIN hs ON hs.host_name = split_part(lower(v.host_name), '.', 1)
), z AS (
  SELECT entity AS cluster_name, bool_or(lower(tag_name) = 'fz1') AS fz1, bool_or(lower(tag_name) = 'fz2') AS fz2
  FROM tag_assignment WHERE lower(entity_type) = 'clustercomputeresource' AND lower(tag_name) IN ('fz1', 'fz2')
  GROUP BY entity
), l AS (
  SELECT DISTINCT array_name,
         CASE WHEN cluster_suffix IS NULL THEN cluster_base ELSE cluster_base || '-' || cluster_suffix END AS cluster_name
  FROM cs WHERE array_name IS NOT NULL AND cluster_base IS NOT NULL
), g AS (
  SELECT l.array_name, count(*) AS clusters, count(*) FILTER (WHERE z.fz1) AS fz1_clusters,
         count(*) FILTER (WHERE z.fz2) AS fz2_clusters, count(*) FILTER (WHERE z.fz1 IS NULL) AS unzoned_clusters
  FROM l LEFT JOIN z USING (cluster_name) GROUP BY l.array_name
)
SELECT *, CASE WHEN fz1_clusters > 0 AND fz2_clusters > 0 THEN 'both' WHEN fz1_clusters > 0 THEN 'FZ1'
               WHEN fz2_clusters > 0 THEN 'FZ2' ELSE 'none' END AS exposure
FROM g
