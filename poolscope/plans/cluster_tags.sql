-- Cluster entities with their FZ1, FZ2, Linux and Windows tag text widened to columns.
WITH t AS (
  SELECT entity, tag_name FROM tag_assignment WHERE lower(entity_type) = 'clustercomputeresource'
), w AS (
  SELECT entity,
         max(CASE WHEN lower(tag_name) = 'fz1' THEN tag_name END) AS fz1,
         max(CASE WHEN lower(tag_name) = 'fz2' THEN tag_name END) AS fz2,
         max(CASE WHEN lower(tag_name) = 'linux' THEN tag_name END) AS linux,
         max(CASE WHEN lower(tag_name) = 'windows' THEN tag_name END) AS windows
  FROM t GROUP BY entity
)
SELECT CASE WHEN strpos(entity, '-') > 0 THEN substr(entity, 1, strpos(entity, '-') - 1) ELSE entity END AS cluster_base,
       fz1, fz2, linux, windows,
       CASE WHEN strpos(entity, '-') > 0 THEN substr(entity, strpos(entity, '-') + 1) END AS cluster_suffix
FROM w
