-- Visitors per campaign of their first product view who fill a cart, check out and buy within 30 days.
WITH e AS (
  SELECT user_pseudo_id AS v, event_name AS n, event_timestamp AS t, traffic_source AS s
  FROM app_event WHERE trim(user_pseudo_id, E' \t\n\r\f\v') <> ''),
starts AS (
  SELECT v, t AS t0, s.source AS source, s.medium AS medium, s.name AS campaign
  FROM e WHERE n = 'view_item'
  QUALIFY row_number() OVER (PARTITION BY v ORDER BY t, s.source NULLS LAST, s.medium NULLS LAST, s.name NULLS LAST) = 1),
carts AS (SELECT v, min(t) AS t1 FROM e JOIN starts USING (v) WHERE n = 'add_to_cart' AND t BETWEEN t0 AND t0 + 2592000000000 GROUP BY v),
checkouts AS (SELECT v, min(t) AS t2 FROM e JOIN starts USING (v) JOIN carts USING (v)
              WHERE n = 'begin_checkout' AND t BETWEEN t1 AND t0 + 2592000000000 GROUP BY v),
purchases AS (SELECT v, min(t) AS t3 FROM e JOIN starts USING (v) JOIN checkouts USING (v)
              WHERE n = 'purchase' AND t BETWEEN t2 AND t0 + 2592000000000 GROUP BY v)
SELECT source, medium, campaign, count(*) AS view_cnt, count(t1) AS cart_cnt, count(t2) AS checkout_cnt,
       count(t3) AS purchase_cnt, avg((t3 - t0) / 3600000000.0) AS avg_hours
FROM starts LEFT JOIN carts USING (v) LEFT JOIN checkouts USING (v) LEFT JOIN purchases USING (v)
GROUP BY ALL
