-- Cluster names used in two or more vcenters.
SELECT cluster_name, count(DISTINCT vcenter) AS vcenters, count(DISTINCT lower(host_name)) AS hosts,
       list_sort(list_distinct(list(vcenter))) AS vcenter_list
FROM host_hw WHERE cluster_name IS NOT NULL GROUP BY cluster_name HAVING count(DISTINCT vcenter) >= 2
