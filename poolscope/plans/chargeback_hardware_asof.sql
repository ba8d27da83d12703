-- Each chargeback row with its host's newest hardware record at or before its load time.
WITH hw AS (SELECT * FROM (SELECT nullif(split_part(lower(host_name), '.', 1), 'n/a') AS k, *, row_number() OVER (PARTITION BY nullif(split_part(lower(host_name), '.', 1), 'n/a'), collected_at
            ORDER BY vcenter NULLS FIRST, cluster_name NULLS FIRST, model NULLS FIRST, cpu_model NULLS FIRST,
                     memory_gb NULLS FIRST, evc NULLS FIRST) AS n FROM host_hw) WHERE n = 1 AND k IS NOT NULL),
f AS (SELECT c.*, nullif(split_part(lower(host_name), '.', 1), 'n/a') AS k FROM chargeback_fact c LEFT JOIN host_dim USING (host_tk))
SELECT f.host_tk, f.storage_tk, f.date_tk, f.mapped_by_vm, f.provisioned_mb, f.used_mb, f.loaded_at, hw.vcenter,
       hw.cluster_name, hw.model, hw.cpu_model, hw.memory_gb, hw.evc, hw.collected_at AS hw_collected_at
FROM f ASOF LEFT JOIN hw ON f.k = hw.k AND f.loaded_at >= hw.collected_at
