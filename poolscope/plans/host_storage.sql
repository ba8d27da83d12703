-- Latest mapped chargeback rows per host, array and tier in TB; SVC, ONTAP and 7-Mode left out.
SELECT split_part(lower(h.host_name), '.', 1) AS host_name, s.array_name, s.tier,
       round(f.provisioned_mb / 1048576.0, 4) AS allocated_tb,
       round(f.used_mb / 1048576.0, 4) AS used_tb
FROM chargeback_fact f
JOIN date_dim d ON d.date_tk = f.date_tk
JOIN host_dim h ON h.host_tk = f.host_tk
JOIN storage_dim s ON s.storage_tk = f.storage_tk
WHERE d.latest = 1 AND f.mapped_by_vm = 1
  AND lower(s.family) <> 'svc'
  AND lower(s.microcode_version) NOT LIKE '%ontap%'
  AND lower(s.microcode_version) NOT LIKE '%7-mode%'
