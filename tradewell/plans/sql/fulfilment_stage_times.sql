-- Hours from one milestone to the next by order month; milestones are the latest operations of each label.
WITH b AS (SELECT strptime(max(ds), '%Y%m%d') + INTERVAL 1 DAY AS e FROM ord_header),
o AS (SELECT item_id, create_time AS t, regexp_extract(op_type, '[一-龥]+') AS n FROM ord_op, b WHERE item_id IS NOT NULL AND create_time < b.e),
m AS (SELECT item_id, max(t) FILTER (WHERE n = '订单提交') AS t0, max(t) FILTER (WHERE n = '已支付') AS t1, max(t) FILTER (WHERE n IN ('仓库已入库', '系统入库')) AS t2,
             max(t) FILTER (WHERE n = '出库打包完毕') AS t3, max(t) FILTER (WHERE n IN ('已发货', '批量已发货')) AS t4, max(t) FILTER (WHERE n = '已寄送海外') AS t5,
             max(t) FILTER (WHERE n = '已收到货') AS t6, count(*) FILTER (WHERE n IN ('取消订购', '订单退款')) > 0 AS gone FROM o GROUP BY item_id),
s AS (SELECT strftime(t0, '%Y%m') AS month, gone, unnest([
        {'c': 'PAY', 'a': t0, 'z': t1}, {'c': 'STOCK_IN', 'a': t1, 'z': t2}, {'c': 'PACK', 'a': t2, 'z': t3},
        {'c': 'SEND', 'a': t3, 'z': t4}, {'c': 'EXPORT', 'a': t4, 'z': t5}, {'c': 'RECEIVE', 'a': t5, 'z': t6}]) AS s FROM m WHERE t0 IS NOT NULL),
h AS (SELECT month, s.c AS stage_cd, gone, s.z IS NULL AS open, (epoch_us(s.z) - epoch_us(s.a)) / 3600000000.0 AS h FROM s WHERE s.a IS NOT NULL)
SELECT month, stage_cd, count(*) FILTER (WHERE h >= 0) AS done_cnt, count(*) FILTER (WHERE h < 0) AS disorder_cnt, count(*) FILTER (WHERE open AND NOT gone) AS wait_cnt,
       quantile_cont(h, 0.5) FILTER (WHERE h >= 0) AS hours_p50, quantile_cont(h, 0.9) FILTER (WHERE h >= 0) AS hours_p90, max(h) FILTER (WHERE h >= 0) AS hours_max
FROM h GROUP BY month, stage_cd
