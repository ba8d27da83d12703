-- Stays of every VM on one host and cluster.
WITH s AS (SELECT vm_name, collected_at, k, cluster_name, row_number() OVER w AS n
           FROM (SELECT DISTINCT vm_name, collected_at, nullif(split_part(lower(host_name), '.', 1), 'n/a') AS k, cluster_name FROM vm_placement_log)
           WINDOW w AS (PARTITION BY vm_name, collected_at ORDER BY k NULLS FIRST, cluster_name NULLS FIRST)),
m AS (SELECT *, row_number() OVER w = 1 OR k IS DISTINCT FROM lag(k) OVER w
                OR cluster_name IS DISTINCT FROM lag(cluster_name) OVER w AS moved
      FROM s WHERE n = 1 WINDOW w AS (PARTITION BY vm_name ORDER BY collected_at)),
r AS (SELECT *, sum(moved::INT) OVER (PARTITION BY vm_name ORDER BY collected_at) AS stay FROM m)
SELECT vm_name, any_value(k) AS host_key, any_value(cluster_name) AS cluster_name, min(collected_at) AS valid_from,
       lead(min(collected_at)) OVER (PARTITION BY vm_name ORDER BY stay) AS valid_to, max(collected_at) AS last_seen,
       count(*) AS sightings
FROM r GROUP BY vm_name, stay
