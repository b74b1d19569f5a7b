-- Rounded allocation of each drop-ship order's newest parcel over its eligible lines.
WITH b AS (SELECT max(ds) AS d FROM ord_header),
l AS (SELECT * FROM (SELECT d.*, row_number() OVER (PARTITION BY id ORDER BY ds DESC, update_time DESC) AS rn
                     FROM ds_line d, b WHERE d.ds <= b.d) WHERE rn = 1
      AND coalesce(del_flag, 0) <> 1 AND coalesce(order_type, -1) NOT IN (2, 4)),
v AS (SELECT * FROM (SELECT p.*, row_number() OVER (PARTITION BY pkg_no ORDER BY update_time DESC) AS rn
                     FROM parcel p WHERE ds_order_id IS NOT NULL AND del_flag = 0) WHERE rn = 1),
op AS (SELECT * FROM (SELECT v.*, row_number() OVER (PARTITION BY ds_order_id ORDER BY create_time DESC, pkg_no DESC) AS r2 FROM v) WHERE r2 = 1),
t AS (SELECT l.id, l.order_id, CAST(round(coalesce(l.purchase_amount, 0) * 10000) AS HUGEINT) AS a4,
             sum(CAST(round(coalesce(l.purchase_amount, 0) * 10000) AS HUGEINT)) OVER (PARTITION BY l.order_id) AS s4 FROM l),
x AS (SELECT t.*, op.*, CASE WHEN op.pkg_no IS NULL OR s4 = 0 THEN 0 ELSE (2 * a4 * 10000 + s4) // (2 * s4) END AS rate
      FROM t LEFT JOIN op ON op.ds_order_id = t.order_id)
SELECT id AS ds_line_id, order_id AS ds_order_id, pkg_no, CAST(rate AS DOUBLE) / 10000 AS alloc_rate,
       CAST(CASE WHEN rate * CAST(round(coalesce(tot_pre_amt, 0) * 10000) AS HUGEINT) >= 0 THEN (2 * rate * CAST(round(coalesce(tot_pre_amt, 0) * 10000) AS HUGEINT) + 10000) // 20000 ELSE -((2 * -(rate * CAST(round(coalesce(tot_pre_amt, 0) * 10000) AS HUGEINT)) + 10000) // 20000) END AS DOUBLE) / 10000 AS alloc_tot_pre_amt,
       CAST(CASE WHEN rate * CAST(round(coalesce(tot_actl_amt, 0) * 10000) AS HUGEINT) >= 0 THEN (2 * rate * CAST(round(coalesce(tot_actl_amt, 0) * 10000) AS HUGEINT) + 10000) // 20000 ELSE -((2 * -(rate * CAST(round(coalesce(tot_actl_amt, 0) * 10000) AS HUGEINT)) + 10000) // 20000) END AS DOUBLE) / 10000 AS alloc_tot_actl_amt,
       CAST(CASE WHEN rate * CAST(round(coalesce(tech_srv_pre_fee, 0) * 10000) AS HUGEINT) >= 0 THEN (2 * rate * CAST(round(coalesce(tech_srv_pre_fee, 0) * 10000) AS HUGEINT) + 10000) // 20000 ELSE -((2 * -(rate * CAST(round(coalesce(tech_srv_pre_fee, 0) * 10000) AS HUGEINT)) + 10000) // 20000) END AS DOUBLE) / 10000 AS alloc_tech_srv_pre_fee,
       CAST(CASE WHEN rate * CAST(round(coalesce(tech_srv_actl_fee, 0) * 10000) AS HUGEINT) >= 0 THEN (2 * rate * CAST(round(coalesce(tech_srv_actl_fee, 0) * 10000) AS HUGEINT) + 10000) // 20000 ELSE -((2 * -(rate * CAST(round(coalesce(tech_srv_actl_fee, 0) * 10000) AS HUGEINT)) + 10000) // 20000) END AS DOUBLE) / 10000 AS alloc_tech_srv_actl_fee,
       CAST(CASE WHEN rate * CAST(round(coalesce(ins_amt, 0) * 10000) AS HUGEINT) >= 0 THEN (2 * rate * CAST(round(coalesce(ins_amt, 0) * 10000) AS HUGEINT) + 10000) // 20000 ELSE -((2 * -(rate * CAST(round(coalesce(ins_amt, 0) * 10000) AS HUGEINT)) + 10000) // 20000) END AS DOUBLE) / 10000 AS alloc_ins_amt,
       CAST(CASE WHEN rate * CAST(round(coalesce(diff_amt, 0) * 10000) AS HUGEINT) >= 0 THEN (2 * rate * CAST(round(coalesce(diff_amt, 0) * 10000) AS HUGEINT) + 10000) // 20000 ELSE -((2 * -(rate * CAST(round(coalesce(diff_amt, 0) * 10000) AS HUGEINT)) + 10000) // 20000) END AS DOUBLE) / 10000 AS alloc_diff_amt,
       CAST(CASE WHEN rate * CAST(round(coalesce(succ_diff_amt, 0) * 10000) AS HUGEINT) >= 0 THEN (2 * rate * CAST(round(coalesce(succ_diff_amt, 0) * 10000) AS HUGEINT) + 10000) // 20000 ELSE -((2 * -(rate * CAST(round(coalesce(succ_diff_amt, 0) * 10000) AS HUGEINT)) + 10000) // 20000) END AS DOUBLE) / 10000 AS alloc_succ_diff_amt,
       CAST(CASE WHEN rate * CAST(round(coalesce(cpn_amt, 0) * 10000) AS HUGEINT) >= 0 THEN (2 * rate * CAST(round(coalesce(cpn_amt, 0) * 10000) AS HUGEINT) + 10000) // 20000 ELSE -((2 * -(rate * CAST(round(coalesce(cpn_amt, 0) * 10000) AS HUGEINT)) + 10000) // 20000) END AS DOUBLE) / 10000 AS alloc_cpn_amt,
       CAST(CASE WHEN rate * CAST(round(coalesce(disc_amt, 0) * 10000) AS HUGEINT) >= 0 THEN (2 * rate * CAST(round(coalesce(disc_amt, 0) * 10000) AS HUGEINT) + 10000) // 20000 ELSE -((2 * -(rate * CAST(round(coalesce(disc_amt, 0) * 10000) AS HUGEINT)) + 10000) // 20000) END AS DOUBLE) / 10000 AS alloc_disc_amt,
       CAST(CASE WHEN rate * CAST(round(coalesce(dep_amt, 0) * 10000) AS HUGEINT) >= 0 THEN (2 * rate * CAST(round(coalesce(dep_amt, 0) * 10000) AS HUGEINT) + 10000) // 20000 ELSE -((2 * -(rate * CAST(round(coalesce(dep_amt, 0) * 10000) AS HUGEINT)) + 10000) // 20000) END AS DOUBLE) / 10000 AS alloc_dep_amt,
       CAST(CASE WHEN rate * CAST(round(coalesce(actl_dep_amt, 0) * 10000) AS HUGEINT) >= 0 THEN (2 * rate * CAST(round(coalesce(actl_dep_amt, 0) * 10000) AS HUGEINT) + 10000) // 20000 ELSE -((2 * -(rate * CAST(round(coalesce(actl_dep_amt, 0) * 10000) AS HUGEINT)) + 10000) // 20000) END AS DOUBLE) / 10000 AS alloc_actl_dep_amt,
       CASE WHEN coalesce(is_vol_wt_on, 0) = 1 THEN 0.0 ELSE CAST(CASE WHEN rate * CAST(round(coalesce(actl_wt, 0) * 10000) AS HUGEINT) >= 0 THEN (2 * rate * CAST(round(coalesce(actl_wt, 0) * 10000) AS HUGEINT) + 10000) // 20000 ELSE -((2 * -(rate * CAST(round(coalesce(actl_wt, 0) * 10000) AS HUGEINT)) + 10000) // 20000) END AS DOUBLE) / 10000 END AS alloc_wt,
       CASE WHEN coalesce(is_vol_wt_on, 0) = 1 THEN CAST(CASE WHEN rate * CAST(round(coalesce(actl_wt, 0) * 10000) AS HUGEINT) >= 0 THEN (2 * rate * CAST(round(coalesce(actl_wt, 0) * 10000) AS HUGEINT) + 10000) // 20000 ELSE -((2 * -(rate * CAST(round(coalesce(actl_wt, 0) * 10000) AS HUGEINT)) + 10000) // 20000) END AS DOUBLE) / 10000 ELSE 0.0 END AS alloc_vol,
       (SELECT d FROM b) AS ds
FROM x
