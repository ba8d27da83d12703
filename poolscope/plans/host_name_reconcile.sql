-- Inventory short names matched to warehouse host keys.
WITH i AS (SELECT split_part(lower(host_name), '.', 1) AS short_name, count(DISTINCT host_name) AS inventory_names
           FROM host_hw GROUP BY 1),
w AS (SELECT split_part(lower(host_name), '.', 1) AS short_name, count(*) AS n, min(host_tk) AS host_tk
      FROM host_dim WHERE host_name IS NOT NULL AND lower(host_name) <> 'n/a' GROUP BY 1)
SELECT i.short_name, w.host_tk, coalesce(w.n, 0) AS host_tks,
       CASE WHEN coalesce(w.n, 0) = 0 THEN 'none' WHEN w.n = 1 THEN 'one' ELSE 'many' END AS status,
       i.inventory_names
FROM i LEFT JOIN w USING (short_name)
