-- Warehouse hosts charged on the latest snapshot that the inventory does not know.
SELECT h.host_tk, h.host_name, count(*) AS rows, sum(f.used_mb) / 1048576.0 AS used_tb
FROM chargeback_fact f JOIN date_dim d ON d.date_tk = f.date_tk JOIN host_dim h ON h.host_tk = f.host_tk
WHERE d.latest = 1 AND h.host_name IS NOT NULL AND lower(h.host_name) <> 'n/a'
  AND split_part(lower(h.host_name), '.', 1) NOT IN (SELECT split_part(lower(host_name), '.', 1) FROM host_hw)
GROUP BY h.host_tk, h.host_name
