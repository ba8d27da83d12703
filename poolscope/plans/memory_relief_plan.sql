-- uses: capacity_clean, cluster_tags
-- Overlaps of needs and offers laid end to end, largest first, per datacenter and fault zone.
, zones AS (
  SELECT concat_ws('-', cluster_base, cluster_suffix) AS cluster_name,
         CASE WHEN fz1 IS NOT NULL AND fz2 IS NOT NULL THEN 'both' WHEN fz1 IS NOT NULL THEN 'FZ1'
              WHEN fz2 IS NOT NULL THEN 'FZ2' END AS zone FROM cluster_tags
), free AS (
  SELECT cluster_name, min(datacenter) AS dc, CAST(round(sum(mem_allocable_gb) * 100) AS HUGEINT) AS gb
  FROM capacity_clean WHERE cluster_name IS NOT NULL GROUP BY cluster_name
), c AS (
  SELECT f.*, coalesce(zone, 'none') AS fault_zone FROM free f LEFT JOIN zones z ON z.cluster_name = f.cluster_name WHERE gb <> 0
), laid AS (
  SELECT *, gb < 0 AS needs, sum(abs(gb)) OVER w AS high, sum(abs(gb)) OVER w - abs(gb) AS low
  FROM c WINDOW w AS (PARTITION BY dc, fault_zone, gb < 0 ORDER BY abs(gb) DESC, cluster_name ROWS UNBOUNDED PRECEDING)
), offered AS (
  SELECT dc, fault_zone, max(high) AS total FROM laid WHERE NOT needs GROUP BY ALL
)
SELECT n.dc, n.fault_zone, n.cluster_name AS from_cluster, o.cluster_name AS to_cluster,
       (least(n.high, o.high) - greatest(n.low, o.low)) / 100.0 AS moved_gb
FROM laid n JOIN laid o ON o.dc IS NOT DISTINCT FROM n.dc AND o.fault_zone = n.fault_zone
WHERE n.needs AND NOT o.needs AND least(n.high, o.high) > greatest(n.low, o.low)
UNION ALL
SELECT n.dc, n.fault_zone, n.cluster_name, NULL, (n.high - greatest(n.low, coalesce(total, 0))) / 100.0
FROM laid n LEFT JOIN offered t ON t.dc IS NOT DISTINCT FROM n.dc AND t.fault_zone = n.fault_zone
WHERE n.needs AND n.high > coalesce(total, 0)
