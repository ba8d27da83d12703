-- uses: clusters_without_fault_zone, cluster_tags, cluster_storage
-- A fault zone for each untagged cluster by the tags of its hosts, then by the arrays it shares.
, hosts AS (
  SELECT h.cluster_name, count(DISTINCT lower(h.host_name)) FILTER (WHERE lower(t.tag_name) = 'fz1') AS fz1_hosts,
         count(DISTINCT lower(h.host_name)) FILTER (WHERE lower(t.tag_name) = 'fz2') AS fz2_hosts
  FROM host_hw h JOIN tag_assignment t ON lower(t.entity) = lower(h.host_name) AND lower(t.entity_type) = 'hostsystem'
  GROUP BY h.cluster_name
), links AS (
  SELECT DISTINCT cluster_base, cluster_suffix, array_name FROM cluster_storage WHERE array_name IS NOT NULL
), votes AS (
  SELECT array_name, sign(count(fz1) - count(fz2)) AS vote
  FROM links l JOIN cluster_tags t ON t.cluster_base = l.cluster_base AND t.cluster_suffix IS NOT DISTINCT FROM l.cluster_suffix
  GROUP BY array_name
), arrays AS (
  SELECT concat_ws('-', cluster_base, cluster_suffix) AS cluster_name, count(*) FILTER (WHERE vote > 0) AS fz1_arrays,
         count(*) FILTER (WHERE vote < 0) AS fz2_arrays
  FROM links JOIN votes USING (array_name) WHERE cluster_base IS NOT NULL GROUP BY 1
), s AS (
  SELECT cluster_name, coalesce(fz1_hosts, 0) AS fz1_hosts, coalesce(fz2_hosts, 0) AS fz2_hosts,
         coalesce(fz1_arrays, 0) AS fz1_arrays, coalesce(fz2_arrays, 0) AS fz2_arrays
  FROM (SELECT DISTINCT cluster_name FROM clusters_without_fault_zone)
  LEFT JOIN hosts USING (cluster_name) LEFT JOIN arrays USING (cluster_name)
)
SELECT *, CASE WHEN fz1_hosts > fz2_hosts THEN 'FZ1' WHEN fz1_hosts < fz2_hosts THEN 'FZ2'
               WHEN fz1_arrays > fz2_arrays THEN 'FZ1' WHEN fz1_arrays < fz2_arrays THEN 'FZ2' END AS suggested_zone
FROM s
