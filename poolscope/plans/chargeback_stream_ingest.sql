-- The distinct chargeback rows.
SELECT DISTINCT host_tk, storage_tk, date_tk, mapped_by_vm, provisioned_mb, used_mb, loaded_at FROM chargeback_fact
