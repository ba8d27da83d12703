-- uses: host_storage, vm_inventory_merge
-- Each host's charged storage shared among its active VMs by allocated storage, or equally.
, totals AS (
  SELECT host_name, coalesce(sum(allocated_tb), 0) AS a, coalesce(sum(used_tb), 0) AS u FROM host_storage GROUP BY host_name
), weights AS (
  SELECT lower(vm_name) AS vm, sum(CASE WHEN vm_allocated_tb > 0 AND NOT isnan(vm_allocated_tb) THEN vm_allocated_tb ELSE 0 END) AS w
  FROM (SELECT DISTINCT * FROM vm_storage) GROUP BY ALL
), vms AS (
  SELECT split_part(lower(host_name), '.', 1) AS host_name, vm_uuid, vm_name, coalesce(w, 0) AS w
  FROM vm_inventory_merge LEFT JOIN weights ON vm = lower(vm_name) WHERE is_active = 1 AND host_name IS NOT NULL
), shares AS (
  SELECT *, CASE WHEN sum(w) OVER h > 0 THEN w / sum(w) OVER h ELSE 1.0 / count(*) OVER h END AS part
  FROM vms WINDOW h AS (PARTITION BY host_name)
)
SELECT t.host_name, vm_uuid, vm_name, a * coalesce(part, 1) AS allocated_tb, u * coalesce(part, 1) AS used_tb
FROM totals t LEFT JOIN shares s ON s.host_name = t.host_name
