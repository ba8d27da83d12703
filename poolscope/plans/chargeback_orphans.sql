-- Fact rows whose host, array or date key has no dimension row.
SELECT date_tk, 'host' AS kind, count(*) AS rows, count(DISTINCT host_tk) AS distinct_keys FROM chargeback_fact f
WHERE NOT EXISTS (SELECT 1 FROM host_dim h WHERE h.host_tk = f.host_tk) GROUP BY date_tk
UNION ALL
SELECT date_tk, 'storage', count(*), count(DISTINCT storage_tk) FROM chargeback_fact f
WHERE NOT EXISTS (SELECT 1 FROM storage_dim s WHERE s.storage_tk = f.storage_tk) GROUP BY date_tk
UNION ALL
SELECT date_tk, 'date', count(*), count(DISTINCT date_tk) FROM chargeback_fact f
WHERE NOT EXISTS (SELECT 1 FROM date_dim d WHERE d.date_tk = f.date_tk) GROUP BY date_tk
