-- Paid orders with their user's last campaign visit in the 30 days before; GMV is checked elsewhere.
WITH b AS (SELECT max(ds) AS d FROM ord_header),
o AS (SELECT order_no, arg_max(user_id, ds) AS user_id, arg_max(create_time, ds) AS create_time
      FROM ord_header, b WHERE ds <= b.d GROUP BY order_no HAVING count(pay_time) > 0),
v AS (SELECT user_id, event_timestamp AS ts, traffic_source.source AS source, traffic_source.medium AS medium, traffic_source.name AS campaign
      FROM app_event, b WHERE ds <= b.d AND trim(traffic_source.source) <> '' AND traffic_source.source <> '(direct)'),
j AS (SELECT o.order_no, v.*, row_number() OVER (PARTITION BY o.order_no ORDER BY ts DESC, source, medium NULLS LAST, campaign NULLS LAST) AS rn,
             count(DISTINCT ts) OVER (PARTITION BY o.order_no) AS n
      FROM o JOIN v ON v.user_id = CAST(o.user_id AS VARCHAR) AND v.ts BETWEEN epoch_us(o.create_time) - 30 * 86400000000 AND epoch_us(o.create_time))
SELECT o.order_no, o.user_id, j.source, j.medium, j.campaign, make_timestamp(j.ts) AS visit_time, coalesce(j.n, 0) AS visit_cnt
FROM o LEFT JOIN j ON j.order_no = o.order_no AND j.rn = 1
