-- Orders and their successful payments with the first discrepancy; rates as in the currency dimension.
WITH b AS (SELECT max(ds) AS d, strptime(max(ds), '%Y%m%d') + INTERVAL 1 DAY AS e FROM ord_header),
o AS (SELECT order_no, arg_max(user_id, ds) AS user_id, arg_max(order_status, ds) AS order_status, arg_max(pay_time, ds) AS pay_time
      FROM ord_header, b WHERE ds <= b.d GROUP BY order_no),
r AS (SELECT currency, CASE WHEN coalesce(public_fx_rate, 0) > 0 THEN public_fx_rate WHEN coalesce(follow_rate, 0) > 0 THEN follow_rate
                            WHEN coalesce(rate, 0) > 0 THEN rate WHEN currency = 'TRY' THEN 0.164 ELSE 0 END AS pref
      FROM (SELECT *, row_number() OVER (PARTITION BY currency ORDER BY update_time DESC NULLS LAST, id DESC) AS rn FROM fx_rate) WHERE rn = 1),
p AS (SELECT DISTINCT id, order_no, user_id, upper(trim(currency)) AS ccy, amount, coalesce(trade_time, notify_time, update_time, create_time) AS paid
      FROM pay_txn WHERE record_type = 1 AND status = 3 AND order_no IS NOT NULL),
s AS (SELECT p.order_no, count(*) AS pay_cnt, sum(round(CAST(p.amount AS DECIMAL(20, 8)) * CAST(r.pref AS DECIMAL(12, 6)), 4)) AS amt, count(*) FILTER (WHERE r.pref IS NULL) AS no_rate_cnt,
             max(paid) AS last_pay_time, min(p.user_id) AS low, max(p.user_id) AS high
      FROM p CROSS JOIN b LEFT JOIN r ON r.currency = p.ccy WHERE p.paid < b.e GROUP BY p.order_no)
SELECT coalesce(o.order_no, s.order_no) AS order_no, coalesce(pay_cnt, 0) AS pay_cnt, coalesce(amt, 0) AS pay_amt_cny, coalesce(no_rate_cnt, 0) AS no_rate_cnt, last_pay_time,
       CASE WHEN o.order_no IS NULL THEN 'NO_ORDER' WHEN pay_cnt IS NULL THEN 'NO_PAYMENT' WHEN pay_time IS NULL THEN 'NOT_MARKED'
            WHEN low <> user_id OR high <> user_id THEN 'USER' WHEN pay_cnt > 1 THEN 'REPEATED' WHEN order_status IN (4, 7) THEN 'CANCELLED' ELSE 'OK' END AS issue_cd
FROM o FULL JOIN s ON s.order_no = o.order_no, b WHERE pay_cnt IS NOT NULL OR pay_time < b.e
