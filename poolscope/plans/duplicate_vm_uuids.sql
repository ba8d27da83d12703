-- uuids on two or more inventory records.
SELECT vm_uuid, count(*) AS records, count(*) FILTER (WHERE is_active = 1) AS active_records,
       count(DISTINCT vm_name) AS names, count(DISTINCT lower(host_name)) AS hosts
FROM vm_inventory WHERE vm_uuid IS NOT NULL GROUP BY vm_uuid HAVING count(*) >= 2
