-- Drop-ship line purchase amounts converted to CNY at the preferred rate.
WITH b AS (SELECT max(ds) AS d FROM ord_header),
n AS (SELECT * FROM (SELECT f.*, row_number() OVER (PARTITION BY currency ORDER BY update_time DESC NULLS LAST, id DESC) AS rn
                     FROM fx_rate f) WHERE rn = 1),
fb(ccy, r) AS (VALUES ('TRY', 0.164), ('COP', 0.0019), ('DKK', 1.11), ('NOK', 0.701), ('AED', 1.855), ('ARS', 0.0049),
                      ('CLP', 0.0076), ('CZK', 0.329), ('HUF', 0.0226), ('PEN', 1.984), ('UYU', 0.171)),
rates AS (
  SELECT currency AS ccy_cd,
         CAST(CASE WHEN coalesce(public_fx_rate, 0) > 0 THEN public_fx_rate WHEN coalesce(follow_rate, 0) > 0 THEN follow_rate
                   WHEN coalesce(rate, 0) > 0 THEN rate WHEN fb.r IS NOT NULL THEN fb.r ELSE 0 END AS DECIMAL(18,6)) AS pref_rate
  FROM n LEFT JOIN fb ON fb.ccy = n.currency),
l AS (SELECT * FROM (SELECT d.*, row_number() OVER (PARTITION BY id ORDER BY ds DESC, update_time DESC) AS rn
                     FROM ds_line d, b WHERE d.ds <= b.d) WHERE rn = 1)
SELECT l.id AS ds_line_id, upper(trim(l.currency)) AS ccy, l.purchase_amount, r.pref_rate,
       CAST(round(CAST(l.purchase_amount AS DECIMAL(18,4)) * r.pref_rate, 4) AS DECIMAL(18,4)) AS cny_amt
FROM l LEFT JOIN rates r ON r.ccy_cd = upper(trim(l.currency))
