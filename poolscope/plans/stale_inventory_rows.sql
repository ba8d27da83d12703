-- Records collected more than 24 hours before their table's newest record.
SELECT 'vm_inventory' AS source, vm_name AS name, collected_at,
       (epoch_us((SELECT max(collected_at) FROM vm_inventory)) - epoch_us(collected_at)) / 3600e6 AS age_hours
FROM vm_inventory
WHERE (epoch_us((SELECT max(collected_at) FROM vm_inventory)) - epoch_us(collected_at)) / 3600e6 > 24
UNION ALL
SELECT 'host_hw', host_name, collected_at,
       (epoch_us((SELECT max(collected_at) FROM host_hw)) - epoch_us(collected_at)) / 3600e6
FROM host_hw
WHERE (epoch_us((SELECT max(collected_at) FROM host_hw)) - epoch_us(collected_at)) / 3600e6 > 24
