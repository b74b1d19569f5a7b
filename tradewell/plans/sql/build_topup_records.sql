-- Successful top-ups notified on the day of the newest such notification.
WITH t AS (SELECT DISTINCT ON (id) * FROM pay_txn WHERE record_type = 3 AND status = 3),
b AS (SELECT CAST(max(notify_time) AS DATE) AS d FROM t)
SELECT id AS rechg_id, user_id AS usr_id, trade_no, currency AS ccy, CAST(round(amount, 4) AS DECIMAL(18,4)) AS rechg_amt,
       coalesce(pay_way, 'UNKNOWN') AS pay_mtd_cd, notify_time AS ntfy_time, strftime(b.d, '%Y%m%d') AS ds
FROM t, b WHERE notify_time >= b.d AND notify_time < b.d + INTERVAL 1 DAY
