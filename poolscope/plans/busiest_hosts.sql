-- The 100 hosts (lower-cased name) with the most active VM records.
WITH s AS (
  SELECT lower(host_name) AS host_name,
         count(*) FILTER (WHERE is_active = 1) AS active_vms,
         count(DISTINCT CASE WHEN is_active = 1 THEN vm_uuid END) AS distinct_uuids
  FROM vm_inventory WHERE host_name IS NOT NULL GROUP BY 1
), r AS (
  SELECT *, row_number() OVER (ORDER BY active_vms DESC, host_name ASC) AS rank FROM s
)
SELECT CAST(rank AS INTEGER) AS rank, host_name, active_vms, distinct_uuids,
       EXISTS (SELECT 1 FROM host_hw h WHERE lower(h.host_name) = r.host_name) AS known
FROM r WHERE rank <= 100
