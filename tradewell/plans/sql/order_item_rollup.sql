-- Per order: lines, quantity, distinct SKUs (NULL counts once), goods value and discount.
WITH b AS (SELECT max(ds) AS d FROM ord_header),
cur AS (
  SELECT * FROM (SELECT l.*, row_number() OVER (PARTITION BY item_no
           ORDER BY ds DESC, CASE WHEN data_source = 'main' THEN 0 ELSE 1 END, update_time DESC NULLS LAST) AS rn
         FROM ord_line l, b WHERE l.ds <= b.d) WHERE rn = 1)
SELECT order_no, count(*) AS line_cnt, sum(nums) AS qty,
       count(DISTINCT sku_id) + max(CASE WHEN sku_id IS NULL THEN 1 ELSE 0 END) AS sku_cnt,
       CAST(round(sum(coalesce(CAST(unit_price AS DECIMAL(38,8)) * nums, 0)), 4) AS DECIMAL(38,4)) AS goods_amt,
       CAST(round(sum(coalesce(discount_amount, 0)), 4) AS DECIMAL(38,4)) AS disc_amt
FROM cur GROUP BY order_no
