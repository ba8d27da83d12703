-- Hosts by model, CPU and memory across all clusters.
SELECT model, cpu_model, memory_gb, count(DISTINCT lower(host_name)) AS hosts,
       count(DISTINCT cluster_name) AS clusters, count(DISTINCT vcenter) AS vcenters
FROM host_hw GROUP BY ALL
