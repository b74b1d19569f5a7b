-- Stretches of days in which a native line's status, parcel, quantity and price stayed the same.
WITH days AS (
  SELECT item_no, ds, goods_status, package_no, nums, unit_price
  FROM ord_line WHERE ds <= (SELECT max(ds) FROM ord_header)
  QUALIFY row_number() OVER (PARTITION BY item_no, ds ORDER BY CASE WHEN data_source = 'main' THEN 0 ELSE 1 END,
                             update_time DESC NULLS LAST, data_source) = 1),
marked AS (
  SELECT *, row_number() OVER w = 1 OR goods_status IS DISTINCT FROM lag(goods_status) OVER w OR package_no IS DISTINCT FROM lag(package_no) OVER w
            OR nums IS DISTINCT FROM lag(nums) OVER w OR unit_price IS DISTINCT FROM lag(unit_price) OVER w AS starts
  FROM days WINDOW w AS (PARTITION BY item_no ORDER BY ds))
SELECT item_no, row_number() OVER w AS seq, goods_status, package_no, nums, unit_price, ds AS valid_from,
       coalesce(lead(ds) OVER w, '99991231') AS valid_to, CASE WHEN lead(ds) OVER w IS NULL THEN 1 ELSE 0 END AS is_current
FROM marked WHERE starts WINDOW w AS (PARTITION BY item_no ORDER BY ds)
