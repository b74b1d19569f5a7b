-- Abnormal flag and order, parcel and total GMV per current native line.
WITH b AS (SELECT max(ds) AS d, strptime(max(ds), '%Y%m%d') + INTERVAL 1 DAY AS e FROM ord_header),
cur AS (
  SELECT * FROM (SELECT l.*, row_number() OVER (PARTITION BY item_no
           ORDER BY ds DESC, CASE WHEN data_source = 'main' THEN 0 ELSE 1 END, update_time DESC NULLS LAST) AS rn
         FROM ord_line l, b WHERE l.ds <= b.d) WHERE rn = 1),
f AS (SELECT * FROM (SELECT p.*, row_number() OVER (PARTITION BY pkg_no ORDER BY update_time DESC) AS rn FROM parcel p) WHERE rn = 1),
v AS (SELECT c.item_no, c.package_no AS pkg_no, CAST(round(coalesce(c.unit_price * c.nums, 0) * 10000) AS HUGEINT) AS w4,
             CAST(round(coalesce(f.tot_pre_amt, 0) * 10000) AS HUGEINT) AS fee
      FROM cur c LEFT JOIN f ON f.pkg_no = c.package_no
      WHERE c.package_no IS NOT NULL AND trim(c.package_no) <> '' AND trim(c.package_no) <> '-99'),
g AS (SELECT v.*, count(*) OVER (PARTITION BY pkg_no) AS n, sum(w4) OVER (PARTITION BY pkg_no) AS s4,
             row_number() OVER (PARTITION BY pkg_no ORDER BY item_no) AS rk FROM v),
r AS (SELECT g.*, CASE WHEN s4 = 0 THEN (20000 + n) // (2 * n) ELSE (2 * w4 * 10000 + s4) // (2 * s4) END AS raw FROM g),
x AS (SELECT r.*, CASE WHEN raw * fee >= 0 THEN (2 * raw * fee + 10000) // 20000 ELSE -((2 * -(raw * fee) + 10000) // 20000) END AS part FROM r),
alloc AS (SELECT item_no, CASE WHEN rk = n THEN fee - coalesce(sum(CASE WHEN rk < n THEN part END) OVER (PARTITION BY pkg_no), 0)
                               ELSE part END AS pre4 FROM x),
ord AS (SELECT order_no, arg_max(order_status, ds) FILTER (WHERE order_status IS NOT NULL) AS order_status
        FROM ord_header, b WHERE ord_header.ds <= b.d GROUP BY order_no),
dsl AS (SELECT * FROM (SELECT x.*, row_number() OVER (PARTITION BY id ORDER BY ds DESC, update_time DESC) AS rn
                       FROM ds_line x, b WHERE x.ds <= b.d) WHERE rn = 1),
ret AS (SELECT DISTINCT item_id FROM ord_op, b WHERE item_id IS NOT NULL AND create_time < b.e
          AND regexp_extract(op_type, '[一-龥]+') IN ('申请退货', '退货完成', '订单退款')),
y AS (
  SELECT c.item_no,
    CASE WHEN coalesce(d.del_flag = 1 OR d.status IN (9, 10, 11), false)
           OR coalesce(o.order_status IN (4, 6, 7), false)
           OR coalesce(c.goods_status IN (11, 12, 16, 17, 18, 19, 20, 21, 24, 25, 26, 27, 33, 34, 35, 38, 39, 40, 41, 42,
                                          49, 50, 51, 52, 53), false)
           OR coalesce(p.pay_status IN (4, 5, 6) OR p.bag_status IN (1, 2, 3), false)
           OR coalesce(c.return_fee > 0, false) OR ret.item_id IS NOT NULL THEN 1 ELSE 0 END AS is_abnormal,
    round(coalesce(c.unit_price * c.nums, 0), 4) AS item_ord_amt, coalesce(c.discount_amount, 0) AS disc,
    coalesce(a.pre4, 0) / 10000.0 AS pre
  FROM cur c
  LEFT JOIN alloc a ON a.item_no = c.item_no
  LEFT JOIN ord o ON o.order_no = c.order_no
  LEFT JOIN dsl d ON d.id = c.plugin_line_id
  LEFT JOIN f p ON p.pkg_no = c.package_no AND trim(c.package_no) NOT IN ('', '-99')
  LEFT JOIN ret ON ret.item_id = c.item_no)
SELECT item_no, is_abnormal, item_ord_amt,
       CASE WHEN is_abnormal = 1 THEN 0 ELSE greatest(item_ord_amt - disc, 0) END AS ord_gmv,
       CASE WHEN is_abnormal = 1 THEN 0 ELSE greatest(pre, 0) END AS pkg_gmv,
       CASE WHEN is_abnormal = 1 THEN 0 ELSE greatest(item_ord_amt - disc, 0) + greatest(pre, 0) END AS tot_gmv
FROM y
