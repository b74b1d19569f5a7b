-- Rows of each link without a key, or with one that the other table doesn't know.
WITH u AS (
  SELECT 'ord_line.order_no' AS from_col, 'ord_header.order_no' AS to_col, CAST(k AS VARCHAR) AS k, k IN (SELECT order_no AS k FROM ord_header) AS known FROM (SELECT order_no AS k FROM ord_line)
  UNION ALL SELECT 'ord_line.package_no' AS from_col, 'parcel.pkg_no' AS to_col, CAST(k AS VARCHAR) AS k, k IN (SELECT pkg_no AS k FROM parcel) AS known FROM (SELECT package_no AS k FROM ord_line)
  UNION ALL SELECT 'ord_line.plugin_line_id' AS from_col, 'ds_line.id' AS to_col, CAST(k AS VARCHAR) AS k, k IN (SELECT id AS k FROM ds_line) AS known FROM (SELECT plugin_line_id AS k FROM ord_line)
  UNION ALL SELECT 'ord_line.category_id' AS from_col, 'category.cid' AS to_col, CAST(k AS VARCHAR) AS k, k IN (SELECT cid AS k FROM category) AS known FROM (SELECT category_id AS k FROM ord_line)
  UNION ALL SELECT 'ord_op.item_id' AS from_col, 'ord_line.item_no' AS to_col, CAST(k AS VARCHAR) AS k, k IN (SELECT item_no AS k FROM ord_line) AS known FROM (SELECT item_id AS k FROM ord_op)
  UNION ALL SELECT 'parcel.order_no' AS from_col, 'ord_header.order_no' AS to_col, CAST(k AS VARCHAR) AS k, k IN (SELECT order_no AS k FROM ord_header) AS known FROM (SELECT order_no AS k FROM parcel)
  UNION ALL SELECT 'parcel.ds_order_id' AS from_col, 'ds_line.order_id' AS to_col, CAST(k AS VARCHAR) AS k, k IN (SELECT order_id AS k FROM ds_line) AS known FROM (SELECT ds_order_id AS k FROM parcel)
  UNION ALL SELECT 'pay_txn.order_no' AS from_col, 'ord_header.order_no' AS to_col, CAST(k AS VARCHAR) AS k, k IN (SELECT order_no AS k FROM ord_header) AS known FROM (SELECT order_no AS k FROM pay_txn)
  UNION ALL SELECT 'trk_event.express_no' AS from_col, 'parcel.trk_no' AS to_col, CAST(k AS VARCHAR) AS k, k IN (SELECT trk_no AS k FROM parcel) AS known FROM (SELECT express_no AS k FROM trk_event)
  UNION ALL SELECT 'ord_header.user_id' AS from_col, 'user_acct.user_id' AS to_col, CAST(k AS VARCHAR) AS k, k IN (SELECT user_id AS k FROM user_acct) AS known FROM (SELECT user_id AS k FROM ord_header)
  UNION ALL SELECT 'ds_line.user_id' AS from_col, 'user_acct.user_id' AS to_col, CAST(k AS VARCHAR) AS k, k IN (SELECT user_id AS k FROM user_acct) AS known FROM (SELECT user_id AS k FROM ds_line)
  UNION ALL SELECT 'pay_txn.user_id' AS from_col, 'user_acct.user_id' AS to_col, CAST(k AS VARCHAR) AS k, k IN (SELECT user_id AS k FROM user_acct) AS known FROM (SELECT user_id AS k FROM pay_txn)
  UNION ALL SELECT 'ITEM.provider_id' AS from_col, 'SUPPLIER.id' AS to_col, CAST(k AS VARCHAR) AS k, k IN (SELECT id AS k FROM catalogue_rec WHERE src = 'SUPPLIER') AS known FROM (SELECT provider_id AS k FROM catalogue_rec WHERE src = 'ITEM')
  UNION ALL SELECT 'ITEM.category_id' AS from_col, 'category.cid' AS to_col, CAST(k AS VARCHAR) AS k, k IN (SELECT cid AS k FROM category) AS known FROM (SELECT category_id AS k FROM catalogue_rec WHERE src = 'ITEM')
  UNION ALL SELECT 'SHOPIFY.fulfillment_service_id' AS from_col, 'SERVICE.rec_key' AS to_col, CAST(k AS VARCHAR) AS k, k IN (SELECT rec_key AS k FROM store_rec WHERE src = 'SERVICE') AS known FROM (SELECT fulfillment_service_id AS k FROM store_rec WHERE src = 'SHOPIFY')),
e AS (SELECT *, k IS NULL OR trim(k) = '' OR k = '-99' AS is_empty FROM u)
SELECT from_col, to_col, count(*) AS row_cnt, count(*) FILTER (WHERE is_empty) AS empty_cnt,
       count(*) FILTER (WHERE NOT is_empty AND known IS NOT TRUE) AS orphan_cnt,
       count(DISTINCT k) FILTER (WHERE NOT is_empty AND known IS NOT TRUE) AS orphan_keys
FROM e GROUP BY from_col, to_col
