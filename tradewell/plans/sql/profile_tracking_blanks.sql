-- NULL-or-blank counts per column of the joined tracking events.
WITH e AS (SELECT * FROM trk_event t WHERE ds = (SELECT max(ds) FROM trk_event x WHERE x.feed = t.feed)),
p AS (SELECT * FROM (SELECT p.*, row_number() OVER (PARTITION BY trk_no ORDER BY update_time DESC, create_time DESC, pkg_no DESC) AS rn
                     FROM parcel p WHERE trk_no IS NOT NULL) WHERE rn = 1),
j AS (SELECT e.express_no, p.exprs_nm, p.line_nm, p.rcv_cntry, e.position, e.description, e.change_time
      FROM e JOIN p ON e.express_no = p.trk_no),
u AS (SELECT 'express_no' AS column_name, express_no AS v FROM j UNION ALL SELECT 'exprs_nm', exprs_nm FROM j
      UNION ALL SELECT 'line_nm', line_nm FROM j UNION ALL SELECT 'rcv_cntry', rcv_cntry FROM j
      UNION ALL SELECT 'position', position FROM j UNION ALL SELECT 'description', description FROM j
      UNION ALL SELECT 'change_time', change_time FROM j),
n AS (SELECT column_name, count(*) AS row_cnt, count(*) FILTER (WHERE v IS NULL OR trim(v) = '') AS empty_cnt FROM u GROUP BY column_name)
SELECT column_name, row_cnt, empty_cnt,
       CASE WHEN row_cnt > 0 THEN ((2 * empty_cnt * 1000000 + row_cnt) // (2 * row_cnt)) / 10000.0 END AS empty_pct FROM n
