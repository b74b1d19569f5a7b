-- Newest rate row per currency text with its preferred rate to CNY.
WITH b AS (SELECT max(ds) AS d FROM ord_header),
n AS (SELECT * FROM (SELECT f.*, row_number() OVER (PARTITION BY currency ORDER BY update_time DESC NULLS LAST, id DESC) AS rn
                     FROM fx_rate f) WHERE rn = 1),
fb(ccy, r) AS (VALUES ('TRY', 0.164), ('COP', 0.0019), ('DKK', 1.11), ('NOK', 0.701), ('AED', 1.855), ('ARS', 0.0049),
                      ('CLP', 0.0076), ('CZK', 0.329), ('HUF', 0.0226), ('PEN', 1.984), ('UYU', 0.171)),
x AS (SELECT n.*, coalesce(public_fx_rate, 0) AS pub, coalesce(follow_rate, 0) AS fin, coalesce(rate, 0) AS bl, fb.r AS fbr
      FROM n LEFT JOIN fb ON fb.ccy = n.currency)
SELECT currency AS ccy_cd, id AS rate_id, language AS ccy_lang,
       CAST(pub AS DECIMAL(18,6)) AS pub_rate, CAST(fin AS DECIMAL(18,6)) AS fin_rate, CAST(bl AS DECIMAL(18,6)) AS exch_rate,
       CAST(CASE WHEN pub > 0 THEN pub WHEN fin > 0 THEN fin WHEN bl > 0 THEN bl WHEN fbr IS NOT NULL THEN fbr ELSE 0 END AS DECIMAL(18,6)) AS pref_rate,
       CASE WHEN pub > 0 THEN 'PUB' WHEN fin > 0 THEN 'FIN' WHEN bl > 0 THEN 'RATE' WHEN fbr IS NOT NULL THEN 'FALLBACK' ELSE 'NONE' END AS rate_src_cd,
       CASE WHEN status = 1 THEN 1 ELSE 0 END AS is_valid, update_time AS upd_time, b.d AS ds
FROM x, b
