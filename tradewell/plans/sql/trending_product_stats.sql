-- Per product: paid, stocked-in lines over 180 days and their unit-price range.
WITH b AS (SELECT strptime(max(ds), '%Y%m%d') AS d, max(ds) AS bds FROM ord_header),
cur AS (
  SELECT * FROM (SELECT l.*, row_number() OVER (PARTITION BY item_no
           ORDER BY ds DESC, CASE WHEN data_source = 'main' THEN 0 ELSE 1 END, update_time DESC NULLS LAST) AS rn
         FROM ord_line l, b WHERE l.ds <= b.bds) WHERE rn = 1),
paid AS (SELECT order_no FROM ord_header, b WHERE ord_header.ds <= b.bds AND pay_time IS NOT NULL GROUP BY order_no),
stocked AS (SELECT DISTINCT item_id FROM ord_op, b WHERE create_time < b.d + INTERVAL 1 DAY
              AND regexp_extract(op_type, '[一-龥]+') IN ('仓库已入库', '系统入库')),
l AS (SELECT c.*, CASE WHEN (CASE WHEN json_valid(extend_field) THEN json_extract_string(extend_field, '$.productId') END) IS NOT NULL
                        AND trim((CASE WHEN json_valid(extend_field) THEN json_extract_string(extend_field, '$.productId') END)) <> ''
                       THEN (CASE WHEN json_valid(extend_field) THEN json_extract_string(extend_field, '$.productId') END) ELSE goods_id END AS product_id
      FROM cur c, b WHERE c.create_time >= b.d - INTERVAL 180 DAY AND c.create_time < b.d + INTERVAL 1 DAY
        AND c.goods_status IS NOT NULL AND c.goods_status NOT IN (34, 38)
        AND c.order_no IN (SELECT order_no FROM paid) AND c.item_no IN (SELECT item_id FROM stocked))
SELECT product_id, count(*) AS line_cnt, min(unit_price) AS min_price, max(unit_price) AS max_price FROM l GROUP BY product_id
