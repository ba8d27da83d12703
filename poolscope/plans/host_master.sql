-- Every host of four sources, with what each source says.
WITH h AS (SELECT nullif(split_part(lower(host_name), '.', 1), 'n/a') AS k, vcenter, cluster_name, row_number() OVER (PARTITION BY nullif(split_part(lower(host_name), '.', 1), 'n/a')
           ORDER BY collected_at DESC, vcenter NULLS FIRST, cluster_name NULLS FIRST) AS n FROM host_hw),
i AS (SELECT nullif(split_part(lower(host_name), '.', 1), 'n/a') AS k, count(DISTINCT vm_uuid) FILTER (is_active = 1) AS active_vms FROM vm_inventory GROUP BY 1),
c AS (SELECT nullif(split_part(lower(host_name), '.', 1), 'n/a') AS k, cluster_name, count(DISTINCT vm_name) AS vms FROM vm_cluster GROUP BY 1, 2),
p AS (SELECT k, cluster_name, row_number() OVER (PARTITION BY k ORDER BY (cluster_name IS NULL)::INT, vms DESC, cluster_name) AS n FROM c),
d AS (SELECT nullif(split_part(lower(host_name), '.', 1), 'n/a') AS k, count(*) AS host_tks FROM host_dim GROUP BY 1),
a AS (SELECT k FROM h UNION SELECT k FROM i UNION SELECT k FROM c UNION SELECT k FROM d)
SELECT a.k AS host_key, h.k IS NOT NULL AS in_hardware, i.k IS NOT NULL AS in_vm_inventory, p.k IS NOT NULL AS in_placement,
       d.k IS NOT NULL AS in_storage, h.vcenter, h.cluster_name, p.cluster_name AS placement_cluster,
       coalesce(h.cluster_name <> p.cluster_name, false) AS clusters_differ, coalesce(active_vms, 0) AS active_vms,
       coalesce(host_tks, 0) AS host_tks
FROM a LEFT JOIN h ON a.k = h.k AND h.n = 1 LEFT JOIN i ON a.k = i.k LEFT JOIN p ON a.k = p.k AND p.n = 1 LEFT JOIN d ON a.k = d.k
WHERE a.k IS NOT NULL
