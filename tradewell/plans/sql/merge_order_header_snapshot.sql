-- Order snapshot at the newest day: per column, the value of the latest day it was set.
WITH b AS (SELECT max(ds) AS d FROM ord_header),
h AS (SELECT DISTINCT * FROM ord_header, b WHERE ord_header.ds <= b.d)
SELECT order_no,
  arg_max(order_status, ds) FILTER (WHERE order_status IS NOT NULL) AS order_status,
  arg_max(user_id, ds) FILTER (WHERE user_id IS NOT NULL) AS user_id,
  arg_max(destination, ds) FILTER (WHERE destination IS NOT NULL) AS destination,
  arg_max(destination_id, ds) FILTER (WHERE destination_id IS NOT NULL) AS destination_id,
  arg_max(store_source, ds) FILTER (WHERE store_source IS NOT NULL) AS store_source,
  arg_max(order_currency, ds) FILTER (WHERE order_currency IS NOT NULL) AS order_currency,
  arg_max(pay_rate, ds) FILTER (WHERE pay_rate IS NOT NULL) AS pay_rate,
  arg_max(postage, ds) FILTER (WHERE postage IS NOT NULL) AS postage,
  arg_max(fee_service, ds) FILTER (WHERE fee_service IS NOT NULL) AS fee_service,
  arg_max(platform_technical_fee, ds) FILTER (WHERE platform_technical_fee IS NOT NULL) AS platform_technical_fee,
  arg_max(del_flag, ds) FILTER (WHERE del_flag IS NOT NULL) AS del_flag,
  arg_max(order_type, ds) FILTER (WHERE order_type IS NOT NULL) AS order_type,
  arg_max(device, ds) FILTER (WHERE device IS NOT NULL) AS device,
  arg_max(pay_time, ds) FILTER (WHERE pay_time IS NOT NULL) AS pay_time,
  arg_max(create_time, ds) FILTER (WHERE create_time IS NOT NULL) AS create_time,
  arg_max(update_time, ds) FILTER (WHERE update_time IS NOT NULL) AS update_time,
  arg_max(extend_field, ds) FILTER (WHERE extend_field IS NOT NULL) AS extend_field,
  max(b.d) AS ds
FROM h, b GROUP BY order_no
