-- Hosts (lower-cased) reported by two or more vcenters, with the newest record's vcenter and cluster.
WITH h AS (SELECT lower(host_name) AS host_name, vcenter, cluster_name, collected_at FROM host_hw),
g AS (
  SELECT host_name, count(DISTINCT vcenter) AS vcenters, min(collected_at) AS oldest_collected_at,
         max(collected_at) AS newest_ts
  FROM h GROUP BY host_name HAVING count(DISTINCT vcenter) >= 2
), pick AS (
  SELECT h.host_name, h.vcenter, h.cluster_name,
         row_number() OVER (PARTITION BY h.host_name ORDER BY h.vcenter, h.cluster_name IS NULL, h.cluster_name) AS rn
  FROM h JOIN g ON g.host_name = h.host_name AND h.collected_at = g.newest_ts
)
SELECT g.host_name, g.vcenters, p.vcenter AS newest_vcenter, p.cluster_name AS newest_cluster, g.oldest_collected_at
FROM g JOIN pick p ON p.host_name = g.host_name AND p.rn = 1
