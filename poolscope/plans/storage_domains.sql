-- Connected groups of cluster bases and arrays, labelled by their smallest base.
WITH RECURSIVE cs AS (
WITH hs AS (
  SELECT split_part(lower(h.host_name), '.', 1) AS host_name, s.array_name, s.tier,
         round(f.provisioned_mb / 1048576.0, 4) AS allocated_tb,
         round(f.used_mb / 1048576.0, 4) AS used_tb
  FROM chargeback_fact f
  JOIN date_dim d ON d.date_tk = f.date_tk
  JOIN host_dim h ON h.host_tk = f.host_tk
  JOIN storage_dim s ON s.storage_tk = f.storage_tk
  WHERE d.latest = 1 AND f.mapped_by_vm = 1 AND lower(s.family) <> 'svc'
    AND lower(s.microcode_version) NOT LIKE '%ontap%' AND lower(s.microcode_version) NOT LIKE '%7-mode%'
)
SELECT DISTINCT
  CASE WHEN strpos(v.cluster_name, '-') > 0 THEN substr(v.cluster_name, 1, strpos(v.cluster_name, '-') - 1) ELSE v.cluster_name END AS cluster_base,
  CASE WHEN strpos(v.cluster_name, '-') > 0 THEN substr(v.cluster_name, strpos(v.cluster_name, '-') + 1) END AS cluster_suffix,
  hs.allocated_tb, hs.used_tb, hs.array_name, hs.tier, '01.31.2024' AS date_update
FROM vm_cluster v JOIN hs ON hs.host_name = split_part(lower(v.host_name), '.', 1)
), e AS (SELECT DISTINCT cluster_base AS b, array_name AS a FROM cs WHERE cluster_base IS NOT NULL AND array_name IS NOT NULL),
bb AS (SELECT DISTINCT x.b AS b1, y.b AS b2 FROM e x JOIN e y ON x.a = y.a),
reach(b1, b2) AS (SELECT b1, b2 FROM bb UNION SELECT r.b1, bb.b2 FROM reach r JOIN bb ON bb.b1 = r.b2),
lab AS (SELECT b1 AS b, min(b2) AS domain FROM reach GROUP BY b1),
sz AS (SELECT l.domain, count(DISTINCT l.b) AS domain_bases FROM lab l GROUP BY l.domain),
arr AS (SELECT l.domain, count(DISTINCT e.a) AS domain_arrays FROM lab l JOIN e ON e.b = l.b GROUP BY l.domain)
SELECT l.b AS cluster_base, l.domain, sz.domain_bases, arr.domain_arrays
FROM lab l JOIN sz USING (domain) JOIN arr USING (domain)
