-- Per native order: parcel count and list, and the newest parcel's waybill, carrier and status.
WITH v AS (
  SELECT * FROM (SELECT p.*, row_number() OVER (PARTITION BY pkg_no ORDER BY update_time DESC) AS rn
                 FROM parcel p WHERE order_no IS NOT NULL) WHERE rn = 1),
n AS (
  SELECT * FROM (SELECT v.*, row_number() OVER (PARTITION BY order_no ORDER BY create_time DESC, pkg_no DESC) AS r2
                 FROM v) WHERE r2 = 1)
SELECT a.order_no, a.pkg_cnt, a.pkg_list, n.pkg_no AS latest_pkg_no, n.trk_no AS latest_trk_no,
       n.exprs_nm AS latest_exprs_nm, n.pkg_status AS latest_pkg_status
FROM (SELECT order_no, count(*) AS pkg_cnt, string_agg(pkg_no, ',' ORDER BY pkg_no) AS pkg_list
      FROM v GROUP BY order_no) a JOIN n USING (order_no)
