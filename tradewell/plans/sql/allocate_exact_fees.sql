-- Exact allocation of parcel fees over native lines, in integer units of 0.0001.
WITH b AS (SELECT max(ds) AS d FROM ord_header),
cur AS (
  SELECT * FROM (SELECT l.*, row_number() OVER (PARTITION BY item_no
           ORDER BY ds DESC, CASE WHEN data_source = 'main' THEN 0 ELSE 1 END, update_time DESC NULLS LAST) AS rn
         FROM ord_line l, b WHERE l.ds <= b.d) WHERE rn = 1),
f AS (SELECT * FROM (SELECT p.*, row_number() OVER (PARTITION BY pkg_no ORDER BY update_time DESC) AS rn FROM parcel p) WHERE rn = 1),
v AS (SELECT c.item_no, c.package_no AS pkg_no,
       CAST(round(coalesce(c.unit_price * c.nums, 0) * 10000) AS HUGEINT) AS w4,
       CAST(round(coalesce(f.tot_pre_amt, 0) * 10000) AS HUGEINT) AS tot_pre_amt,
       CAST(round(coalesce(f.tot_actl_amt, 0) * 10000) AS HUGEINT) AS tot_actl_amt,
       CAST(round(coalesce(f.tech_srv_pre_fee, 0) * 10000) AS HUGEINT) AS tech_srv_pre_fee,
       CAST(round(coalesce(f.tech_srv_actl_fee, 0) * 10000) AS HUGEINT) AS tech_srv_actl_fee,
       CAST(round(coalesce(f.ins_amt, 0) * 10000) AS HUGEINT) AS ins_amt,
       CAST(round(coalesce(f.diff_amt, 0) * 10000) AS HUGEINT) AS diff_amt,
       CAST(round(coalesce(f.succ_diff_amt, 0) * 10000) AS HUGEINT) AS succ_diff_amt,
       CAST(round(coalesce(f.cpn_amt, 0) * 10000) AS HUGEINT) AS cpn_amt,
       CAST(round(coalesce(f.disc_amt, 0) * 10000) AS HUGEINT) AS disc_amt,
       CAST(round(coalesce(f.dep_amt, 0) * 10000) AS HUGEINT) AS dep_amt,
       CAST(round(coalesce(f.actl_dep_amt, 0) * 10000) AS HUGEINT) AS actl_dep_amt
      FROM cur c LEFT JOIN f ON f.pkg_no = c.package_no
      WHERE c.package_no IS NOT NULL AND trim(c.package_no) <> '' AND trim(c.package_no) <> '-99'),
g AS (SELECT v.*, count(*) OVER (PARTITION BY pkg_no) AS n, sum(w4) OVER (PARTITION BY pkg_no) AS s4,
             row_number() OVER (PARTITION BY pkg_no ORDER BY item_no) AS rn FROM v),
r AS (SELECT g.*, CASE WHEN s4 = 0 THEN (20000 + n) // (2 * n) ELSE (2 * w4 * 10000 + s4) // (2 * s4) END AS raw FROM g),
x AS (SELECT r.*, CASE WHEN raw * tot_pre_amt >= 0 THEN (2 * raw * tot_pre_amt + 10000) // 20000 ELSE -((2 * -(raw * tot_pre_amt) + 10000) // 20000) END AS p_tot_pre_amt,
       CASE WHEN raw * tot_actl_amt >= 0 THEN (2 * raw * tot_actl_amt + 10000) // 20000 ELSE -((2 * -(raw * tot_actl_amt) + 10000) // 20000) END AS p_tot_actl_amt,
       CASE WHEN raw * tech_srv_pre_fee >= 0 THEN (2 * raw * tech_srv_pre_fee + 10000) // 20000 ELSE -((2 * -(raw * tech_srv_pre_fee) + 10000) // 20000) END AS p_tech_srv_pre_fee,
       CASE WHEN raw * tech_srv_actl_fee >= 0 THEN (2 * raw * tech_srv_actl_fee + 10000) // 20000 ELSE -((2 * -(raw * tech_srv_actl_fee) + 10000) // 20000) END AS p_tech_srv_actl_fee,
       CASE WHEN raw * ins_amt >= 0 THEN (2 * raw * ins_amt + 10000) // 20000 ELSE -((2 * -(raw * ins_amt) + 10000) // 20000) END AS p_ins_amt,
       CASE WHEN raw * diff_amt >= 0 THEN (2 * raw * diff_amt + 10000) // 20000 ELSE -((2 * -(raw * diff_amt) + 10000) // 20000) END AS p_diff_amt,
       CASE WHEN raw * succ_diff_amt >= 0 THEN (2 * raw * succ_diff_amt + 10000) // 20000 ELSE -((2 * -(raw * succ_diff_amt) + 10000) // 20000) END AS p_succ_diff_amt,
       CASE WHEN raw * cpn_amt >= 0 THEN (2 * raw * cpn_amt + 10000) // 20000 ELSE -((2 * -(raw * cpn_amt) + 10000) // 20000) END AS p_cpn_amt,
       CASE WHEN raw * disc_amt >= 0 THEN (2 * raw * disc_amt + 10000) // 20000 ELSE -((2 * -(raw * disc_amt) + 10000) // 20000) END AS p_disc_amt,
       CASE WHEN raw * dep_amt >= 0 THEN (2 * raw * dep_amt + 10000) // 20000 ELSE -((2 * -(raw * dep_amt) + 10000) // 20000) END AS p_dep_amt,
       CASE WHEN raw * actl_dep_amt >= 0 THEN (2 * raw * actl_dep_amt + 10000) // 20000 ELSE -((2 * -(raw * actl_dep_amt) + 10000) // 20000) END AS p_actl_dep_amt FROM r)
SELECT item_no, pkg_no,
       CAST((CASE WHEN rn = n THEN 10000 - coalesce(sum(CASE WHEN rn < n THEN raw END) OVER (PARTITION BY pkg_no), 0) ELSE raw END) AS DOUBLE) / 10000 AS alloc_rate,
       CAST((CASE WHEN rn = n THEN tot_pre_amt - coalesce(sum(CASE WHEN rn < n THEN p_tot_pre_amt END) OVER (PARTITION BY pkg_no), 0) ELSE p_tot_pre_amt END) AS DOUBLE) / 10000 AS alloc_tot_pre_amt,
       CAST((CASE WHEN rn = n THEN tot_actl_amt - coalesce(sum(CASE WHEN rn < n THEN p_tot_actl_amt END) OVER (PARTITION BY pkg_no), 0) ELSE p_tot_actl_amt END) AS DOUBLE) / 10000 AS alloc_tot_actl_amt,
       CAST((CASE WHEN rn = n THEN tech_srv_pre_fee - coalesce(sum(CASE WHEN rn < n THEN p_tech_srv_pre_fee END) OVER (PARTITION BY pkg_no), 0) ELSE p_tech_srv_pre_fee END) AS DOUBLE) / 10000 AS alloc_tech_srv_pre_fee,
       CAST((CASE WHEN rn = n THEN tech_srv_actl_fee - coalesce(sum(CASE WHEN rn < n THEN p_tech_srv_actl_fee END) OVER (PARTITION BY pkg_no), 0) ELSE p_tech_srv_actl_fee END) AS DOUBLE) / 10000 AS alloc_tech_srv_actl_fee,
       CAST((CASE WHEN rn = n THEN ins_amt - coalesce(sum(CASE WHEN rn < n THEN p_ins_amt END) OVER (PARTITION BY pkg_no), 0) ELSE p_ins_amt END) AS DOUBLE) / 10000 AS alloc_ins_amt,
       CAST((CASE WHEN rn = n THEN diff_amt - coalesce(sum(CASE WHEN rn < n THEN p_diff_amt END) OVER (PARTITION BY pkg_no), 0) ELSE p_diff_amt END) AS DOUBLE) / 10000 AS alloc_diff_amt,
       CAST((CASE WHEN rn = n THEN succ_diff_amt - coalesce(sum(CASE WHEN rn < n THEN p_succ_diff_amt END) OVER (PARTITION BY pkg_no), 0) ELSE p_succ_diff_amt END) AS DOUBLE) / 10000 AS alloc_succ_diff_amt,
       CAST((CASE WHEN rn = n THEN cpn_amt - coalesce(sum(CASE WHEN rn < n THEN p_cpn_amt END) OVER (PARTITION BY pkg_no), 0) ELSE p_cpn_amt END) AS DOUBLE) / 10000 AS alloc_cpn_amt,
       CAST((CASE WHEN rn = n THEN disc_amt - coalesce(sum(CASE WHEN rn < n THEN p_disc_amt END) OVER (PARTITION BY pkg_no), 0) ELSE p_disc_amt END) AS DOUBLE) / 10000 AS alloc_disc_amt,
       CAST((CASE WHEN rn = n THEN dep_amt - coalesce(sum(CASE WHEN rn < n THEN p_dep_amt END) OVER (PARTITION BY pkg_no), 0) ELSE p_dep_amt END) AS DOUBLE) / 10000 AS alloc_dep_amt,
       CAST((CASE WHEN rn = n THEN actl_dep_amt - coalesce(sum(CASE WHEN rn < n THEN p_actl_dep_amt END) OVER (PARTITION BY pkg_no), 0) ELSE p_actl_dep_amt END) AS DOUBLE) / 10000 AS alloc_actl_dep_amt
FROM x
UNION ALL
SELECT item_no, package_no, 0.0, 0.0 AS alloc_tot_pre_amt, 0.0 AS alloc_tot_actl_amt, 0.0 AS alloc_tech_srv_pre_fee, 0.0 AS alloc_tech_srv_actl_fee, 0.0 AS alloc_ins_amt, 0.0 AS alloc_diff_amt, 0.0 AS alloc_succ_diff_amt, 0.0 AS alloc_cpn_amt, 0.0 AS alloc_disc_amt, 0.0 AS alloc_dep_amt, 0.0 AS alloc_actl_dep_amt
FROM cur WHERE package_no IS NULL OR trim(package_no) = '' OR trim(package_no) = '-99'
