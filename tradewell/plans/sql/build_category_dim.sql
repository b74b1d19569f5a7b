-- Category tree flattened to four ancestor levels per node.
WITH RECURSIVE t(cid, lvl, path, names, hs_code) AS (
  SELECT cid, 1, [cid], [cn_name], hs_code FROM category WHERE parent_id IN (0, 999999999)
  UNION ALL
  SELECT c.cid, t.lvl + 1, list_append(t.path, c.cid), list_append(t.names, c.cn_name), c.hs_code
  FROM category c JOIN t ON c.parent_id = t.cid WHERE t.lvl < 4)
SELECT cid AS ctgy_id, lvl AS ctgy_lvl,
  path[least(1, lvl)] AS lvl1_ctgy_id, path[least(2, lvl)] AS lvl2_ctgy_id, path[least(3, lvl)] AS lvl3_ctgy_id, path[least(4, lvl)] AS lvl4_ctgy_id,
  names[least(1, lvl)] AS lvl1_ctgy_nm, names[least(2, lvl)] AS lvl2_ctgy_nm, names[least(3, lvl)] AS lvl3_ctgy_nm, names[least(4, lvl)] AS lvl4_ctgy_nm,
  CASE WHEN cid IN (SELECT parent_id FROM category WHERE parent_id IS NOT NULL) THEN 0 ELSE 1 END AS is_leaf, hs_code
FROM t
