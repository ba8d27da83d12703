-- One row per lower-cased host name: newest collection, ties to the smallest hardware tuple, NULLs first.
WITH r AS (
  SELECT lower(host_name) AS host_name, vcenter, cluster_name, model, cpu_model, memory_gb, evc, collected_at,
         row_number() OVER (PARTITION BY lower(host_name)
                            ORDER BY collected_at DESC, vcenter ASC NULLS FIRST, cluster_name ASC NULLS FIRST,
                                     model ASC NULLS FIRST, cpu_model ASC NULLS FIRST, memory_gb ASC NULLS FIRST,
                                     evc ASC NULLS FIRST) AS rn
  FROM host_hw
)
SELECT host_name, vcenter, cluster_name, model, cpu_model, memory_gb, evc, collected_at FROM r WHERE rn = 1
