-- Latest storage of (host, array) pairs that no VM maps any more, with the last day one did.
WITH latest AS (
  SELECT DISTINCT f.* FROM chargeback_fact f JOIN date_dim d USING (date_tk) WHERE d.latest = 1
), idle AS (
  SELECT host_tk, storage_tk, sum(provisioned_mb) / 1048576.0 AS allocated_tb, sum(used_mb) / 1048576.0 AS used_tb
  FROM latest GROUP BY ALL HAVING count(*) = count(*) FILTER (WHERE mapped_by_vm = 0)
)
SELECT i.host_tk, i.storage_tk, h.host_name, s.array_name, s.tier, allocated_tb, used_tb,
       (SELECT max(d.day) FROM chargeback_fact f JOIN date_dim d USING (date_tk)
        WHERE f.host_tk = i.host_tk AND f.storage_tk = i.storage_tk AND f.mapped_by_vm = 1) AS last_mapped_day
FROM idle i LEFT JOIN host_dim h ON h.host_tk = i.host_tk LEFT JOIN storage_dim s ON s.storage_tk = i.storage_tk
