-- Latest mapped storage on arrays the host-storage dataset rejects, by reason and family.
WITH r AS (
  SELECT f.*, s.family,
    CASE WHEN lower(s.family) = 'svc' THEN 'svc'
         WHEN lower(s.microcode_version) LIKE '%ontap%' THEN 'ontap'
         WHEN lower(s.microcode_version) LIKE '%7-mode%' THEN '7-mode'
         WHEN s.family IS NULL OR s.microcode_version IS NULL THEN 'unknown' END AS reason
  FROM chargeback_fact f
  JOIN date_dim d ON d.date_tk = f.date_tk
  JOIN storage_dim s ON s.storage_tk = f.storage_tk
  WHERE d.latest = 1 AND f.mapped_by_vm = 1
)
SELECT reason, family, count(*) AS rows, sum(provisioned_mb) / 1048576.0 AS allocated_tb,
       sum(used_mb) / 1048576.0 AS used_tb
FROM r WHERE reason IS NOT NULL GROUP BY ALL
