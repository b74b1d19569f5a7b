-- Latest time of each lifecycle milestone per order line, up to the end of the newest order day.
WITH b AS (SELECT strptime(max(ds), '%Y%m%d') + INTERVAL 1 DAY AS e FROM ord_header),
o AS (SELECT item_id, create_time, regexp_extract(op_type, '[一-龥]+') AS lbl
      FROM ord_op, b WHERE item_id IS NOT NULL AND create_time < b.e)
SELECT item_id AS ord_line_no,
  max(create_time) FILTER (WHERE lbl = '订单提交') AS ord_submit_time,
  max(create_time) FILTER (WHERE lbl = '待支付') AS pend_pay_time,
  max(create_time) FILTER (WHERE lbl = '已支付') AS ord_pay_time,
  max(create_time) FILTER (WHERE lbl = '处理中') AS proc_time,
  max(create_time) FILTER (WHERE lbl = '已订购') AS ord_time,
  max(create_time) FILTER (WHERE lbl IN ('仓库已入库', '系统入库')) AS wh_stock_in_time,
  max(create_time) FILTER (WHERE lbl = '等待出库') AS pend_ob_time,
  max(create_time) FILTER (WHERE lbl = '出库打包完毕') AS pkg_cmpl_time,
  max(create_time) FILTER (WHERE lbl IN ('已发货', '批量已发货')) AS snd_time,
  max(create_time) FILTER (WHERE lbl = '已寄送海外') AS snd_ovs_time,
  max(create_time) FILTER (WHERE lbl = '已到货') AS arv_time,
  max(create_time) FILTER (WHERE lbl = '已签收') AS sign_time,
  max(create_time) FILTER (WHERE lbl = '已收到货') AS rcv_time,
  max(create_time) FILTER (WHERE lbl = '取消订购') AS ord_cxl_time,
  max(create_time) FILTER (WHERE lbl = '申请退货') AS rtn_req_time,
  max(create_time) FILTER (WHERE lbl = '退货完成') AS rtn_cmpl_time,
  max(create_time) FILTER (WHERE lbl = '订单退款') AS ord_ref_time,
  (SELECT max(ds) FROM ord_header) AS ds
FROM o GROUP BY item_id
