-- Parcels under way with the times by which half and nine tenths of comparable parcels arrive.
WITH a AS (SELECT strptime(max(ds), '%Y%m%d') + INTERVAL 1 DAY AS now FROM ord_header),
p AS (
  SELECT pkg_no, trk_no, bag_status, pkg_status, trk_dly_time,
         lower(trim(coalesce(exprs_nm, ''), E' \t\n\r\f\v')) AS e, lower(trim(coalesce(line_nm, ''), E' \t\n\r\f\v')) AS l,
         lower(trim(coalesce(rcv_cntry, ''), E' \t\n\r\f\v')) AS c,
         CASE WHEN trk_crt_time > 0 THEN make_timestamp(trk_crt_time // 1000 * 1000000) END AS crt,
         CASE WHEN trk_dly_time > 0 THEN make_timestamp(trk_dly_time // 1000 * 1000000) END AS dly
  FROM (SELECT * FROM parcel QUALIFY row_number() OVER (PARTITION BY pkg_no ORDER BY update_time DESC) = 1) WHERE del_flag = 0),
q AS (SELECT p.*, now, CASE WHEN crt <= now THEN crt END AS sent, CASE WHEN dly <= now THEN dly END AS arrival FROM p, a),
x AS (SELECT e, l, c, epoch(arrival - sent)::BIGINT AS t FROM q WHERE arrival >= sent),
r AS (SELECT e, l, c, count(*) AS n, list_sort(list(t)) AS ts FROM x GROUP BY ALL HAVING count(*) >= 30),
s AS (SELECT l, count(*) AS n, list_sort(list(t)) AS ts FROM x GROUP BY ALL HAVING count(*) >= 30),
w AS (SELECT count(*) AS n, list_sort(list(t)) AS ts FROM x),
o AS (
  SELECT q.*, CASE WHEN r.n IS NOT NULL THEN 'ROUTE' WHEN s.n IS NOT NULL THEN 'LINE' ELSE 'ALL' END AS basis_cd,
         coalesce(r.n, s.n, w.n) AS n, coalesce(r.ts, s.ts, w.ts) AS ts
  FROM q CROSS JOIN w LEFT JOIN r USING (e, l, c) LEFT JOIN s ON s.l = q.l
  WHERE sent IS NOT NULL AND arrival IS NULL AND coalesce(bag_status NOT IN (1, 2, 3), true)
    AND NOT (coalesce(pkg_status = 20, false) AND dly IS NULL)),
z AS (SELECT *, sent + to_seconds(ts[(n + 1) // 2]) AS due_time, sent + to_seconds(ts[(9 * n + 9) // 10]) AS late_time FROM o)
SELECT pkg_no, trk_no, sent AS sent_time, basis_cd, n AS basis_cnt, due_time, late_time, CASE WHEN late_time < now THEN 1 ELSE 0 END AS is_late
FROM z
