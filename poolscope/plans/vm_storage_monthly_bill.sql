-- uses: vm_placement_history
-- TB-days per month and VM; the VMs of a host share each day's storage by what is allocated to them.
, collections AS (
  SELECT DISTINCT collected_at FROM vm_placement_log
), days AS (
  SELECT date_tk, day, coalesce((SELECT max(collected_at) FROM collections WHERE collected_at < day + INTERVAL 1 DAY),
                                (SELECT min(collected_at) FROM collections)) AS collected_at
  FROM date_dim
), weights AS (
  SELECT lower(vm_name) AS vm, sum(CASE WHEN vm_allocated_tb > 0 AND NOT isnan(vm_allocated_tb) THEN vm_allocated_tb ELSE 0 END) AS w
  FROM (SELECT DISTINCT * FROM vm_storage) GROUP BY ALL
), seen AS (
  SELECT DISTINCT vm_name, collected_at FROM vm_placement_log
), vms AS (
  SELECT host_key, s.collected_at, s.vm_name, coalesce(w, 0) AS w
  FROM seen s JOIN vm_placement_history p ON p.vm_name = s.vm_name AND s.collected_at BETWEEN p.valid_from AND p.last_seen
  LEFT JOIN weights ON vm = lower(s.vm_name)
), shares AS (
  SELECT *, CASE WHEN sum(w) OVER h > 0 THEN w / sum(w) OVER h ELSE 1.0 / count(*) OVER h END AS part
  FROM vms WINDOW h AS (PARTITION BY host_key, collected_at)
), charged AS (
  SELECT date_trunc('month', d.day) AS month, d.collected_at, split_part(lower(h.host_name), '.', 1) AS host_key,
         sum(provisioned_mb) AS a, sum(coalesce(used_mb, 0)) AS u
  FROM (SELECT DISTINCT * FROM chargeback_fact) f JOIN days d USING (date_tk) JOIN storage_dim USING (storage_tk)
  LEFT JOIN host_dim h ON h.host_tk = f.host_tk GROUP BY ALL
)
SELECT CAST(month AS DATE) AS month, vm_name, sum(a / 1048576.0 * coalesce(part, 1)) AS allocated_tb_days,
       sum(u / 1048576.0 * coalesce(part, 1)) AS used_tb_days
FROM charged c LEFT JOIN shares s ON s.host_key = c.host_key AND s.collected_at = c.collected_at
GROUP BY ALL
