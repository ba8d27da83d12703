-- VMs that placement shows on two or more (short host, cluster) pairs.
WITH p AS (SELECT DISTINCT vm_name, split_part(lower(host_name), '.', 1) AS host_key, cluster_name FROM vm_cluster)
SELECT vm_name, count(*) AS placements, count(DISTINCT host_key) AS hosts, count(DISTINCT cluster_name) AS clusters
FROM p GROUP BY vm_name HAVING count(*) >= 2
