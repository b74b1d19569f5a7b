-- Newest version of each native order line as of the newest order day.
WITH b AS (SELECT max(ds) AS d FROM ord_header),
ranked AS (
  SELECT l.*, row_number() OVER (PARTITION BY item_no
           ORDER BY ds DESC, CASE WHEN data_source = 'main' THEN 0 ELSE 1 END, update_time DESC NULLS LAST, data_source) AS rn
  FROM ord_line l, b WHERE l.ds <= b.d)
SELECT item_no, order_no, goods_id, goods_name, sku_id, nums, unit_price, weight, volume, goods_status,
       express_no, package_no, category_id, plugin_line_id, discount_amount, return_fee, create_time,
       update_time, extend_field, data_source, ds AS src_ds
FROM ranked WHERE rn = 1
