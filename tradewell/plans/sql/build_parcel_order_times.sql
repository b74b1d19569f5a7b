-- Per parcel: line count and latest order and payment times of its native orders.
WITH b AS (SELECT max(ds) AS d FROM ord_header),
cur AS (
  SELECT * FROM (SELECT l.*, row_number() OVER (PARTITION BY item_no
           ORDER BY ds DESC, CASE WHEN data_source = 'main' THEN 0 ELSE 1 END, update_time DESC NULLS LAST) AS rn
         FROM ord_line l, b WHERE l.ds <= b.d) WHERE rn = 1),
ord AS (
  SELECT order_no,
         arg_max(create_time, ds) FILTER (WHERE create_time IS NOT NULL) AS create_time,
         arg_max(pay_time, ds) FILTER (WHERE pay_time IS NOT NULL) AS pay_time
  FROM ord_header, b WHERE ds <= b.d GROUP BY order_no)
SELECT c.package_no AS pkg_no, count(*) AS line_cnt, max(o.create_time) AS latest_ord_time,
       max(o.pay_time) AS latest_pay_time
FROM cur c LEFT JOIN ord o USING (order_no)
WHERE c.package_no IS NOT NULL AND trim(c.package_no) <> '' AND trim(c.package_no) NOT IN ('-99', '未知')
  AND c.package_no IN (SELECT pkg_no FROM parcel WHERE pkg_no IS NOT NULL)
GROUP BY c.package_no
