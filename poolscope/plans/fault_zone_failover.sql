-- uses: capacity_clean, host_hw_current, cluster_tags
-- Memory load of each fault zone of a datacenter against what the other zone has free.
, c AS (
  SELECT cluster_name, min(datacenter) AS dc, sum(mem_allocable_gb) AS free,
         (SELECT sum(memory_gb) FROM host_hw_current h WHERE h.cluster_name = k.cluster_name) AS installed,
         (SELECT CASE WHEN fz1 IS NOT NULL AND fz2 IS NOT NULL THEN 'both' WHEN fz1 IS NOT NULL THEN 'FZ1'
                      WHEN fz2 IS NOT NULL THEN 'FZ2' END
          FROM cluster_tags t WHERE concat_ws('-', cluster_base, cluster_suffix) = k.cluster_name) AS zone
  FROM capacity_clean k WHERE cluster_name IS NOT NULL GROUP BY cluster_name
), z AS (
  SELECT dc, coalesce(zone, 'none') AS fault_zone, count(*) AS clusters, sum(free) AS free_gb, sum(installed - free) AS load_gb
  FROM c GROUP BY ALL
), o AS (
  SELECT z.*, CASE WHEN z.fault_zone NOT IN ('FZ1', 'FZ2') THEN NULL WHEN x.fault_zone IS NULL THEN 0 ELSE x.free_gb END AS other_free_gb
  FROM z LEFT JOIN z x ON x.dc IS NOT DISTINCT FROM z.dc
    AND x.fault_zone = CASE z.fault_zone WHEN 'FZ1' THEN 'FZ2' WHEN 'FZ2' THEN 'FZ1' END
)
SELECT *, load_gb - other_free_gb AS shortfall_gb FROM o
