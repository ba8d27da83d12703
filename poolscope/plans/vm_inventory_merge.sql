-- One row per VM uuid: newest collection, ties to the smallest (name, host, active) with a NULL host first.
WITH r AS (
  SELECT vm_uuid, vm_name, host_name, is_active, collected_at,
         row_number() OVER (PARTITION BY vm_uuid ORDER BY collected_at DESC, vm_name ASC NULLS FIRST,
                            host_name ASC NULLS FIRST, is_active ASC NULLS FIRST) AS rn
  FROM vm_inventory WHERE vm_uuid IS NOT NULL
)
SELECT vm_uuid, vm_name, host_name, is_active, collected_at FROM r WHERE rn = 1
