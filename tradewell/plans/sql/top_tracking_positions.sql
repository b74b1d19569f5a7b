-- The 20 most frequent trimmed positions with row and distinct-waybill counts.
WITH e AS (SELECT * FROM trk_event t WHERE ds = (SELECT max(ds) FROM trk_event x WHERE x.feed = t.feed)),
c AS (SELECT nullif(trim(position), '') AS value, count(*) AS row_cnt, count(DISTINCT express_no) AS waybill_cnt
      FROM e GROUP BY nullif(trim(position), ''))
SELECT row_number() OVER (ORDER BY row_cnt DESC, waybill_cnt DESC, value ASC NULLS FIRST) AS rank, value, row_cnt, waybill_cnt
FROM c ORDER BY rank LIMIT 20
