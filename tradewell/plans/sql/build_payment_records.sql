-- Successful order payments on the day of the newest successful payment.
WITH p AS (SELECT DISTINCT ON (id) *, coalesce(trade_time, notify_time, update_time, create_time) AS pay_time
           FROM pay_txn WHERE record_type = 1 AND status = 3),
b AS (SELECT CAST(max(pay_time) AS DATE) AS d FROM p),
r AS (SELECT DISTINCT trade_no FROM pay_txn WHERE record_type = 3 AND status = 3 AND trade_no IS NOT NULL)
SELECT p.id AS pay_rcd_id, p.transaction_id AS txn_id, p.user_id AS usr_id, p.order_no, p.trade_no,
       CASE WHEN upper(p.pay_way) = 'BALANCE' THEN 'BALANCE' WHEN r.trade_no IS NOT NULL THEN 'RECHG'
            WHEN p.pay_way IS NOT NULL THEN 'THIRD' ELSE 'UNKNOWN' END AS pay_src_cd,
       p.pay_way AS pay_mtd_cd, p.currency AS ccy, CAST(round(p.amount, 4) AS DECIMAL(18,4)) AS ccy_amt,
       CASE WHEN upper(p.pay_way) = 'BALANCE' THEN 1 ELSE 0 END AS is_bal_pay,
       CASE WHEN r.trade_no IS NOT NULL THEN 1 ELSE 0 END AS is_rechg_pay, p.pay_time, strftime(b.d, '%Y%m%d') AS ds
FROM p CROSS JOIN b LEFT JOIN r ON r.trade_no = p.trade_no
WHERE p.pay_time >= b.d AND p.pay_time < b.d + INTERVAL 1 DAY
