-- Waybills whose numbering is not 1..n (none expected).
WITH e AS (SELECT * FROM trk_event t WHERE ds = (SELECT max(ds) FROM trk_event x WHERE x.feed = t.feed)),
p AS (SELECT * FROM (SELECT p.*, row_number() OVER (PARTITION BY trk_no ORDER BY update_time DESC, create_time DESC, pkg_no DESC) AS rn
                     FROM parcel p WHERE trk_no IS NOT NULL) WHERE rn = 1),
j AS (SELECT e.express_no, p.exprs_nm, p.line_nm, p.rcv_cntry, p.pkg_status, e.position, e.description, e.change_time,
             e.create_time, e.feed FROM e JOIN p ON e.express_no = p.trk_no),
d AS (SELECT * FROM (SELECT j.*, row_number() OVER (PARTITION BY express_no, change_time, position, description
                                                    ORDER BY create_time, feed) AS rn FROM j) WHERE rn = 1),
t AS (SELECT d.*, CASE WHEN regexp_matches(substr(change_time, 1, 19), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
                       THEN try_strptime(substr(change_time, 1, 19), '%Y-%m-%d %H:%M:%S') END AS event_time FROM d),
s AS (SELECT t.*, row_number() OVER (PARTITION BY express_no ORDER BY event_time ASC NULLS LAST, create_time ASC NULLS FIRST,
             change_time ASC NULLS FIRST, description ASC NULLS FIRST, position ASC NULLS FIRST) AS event_seq FROM t),
q AS (SELECT express_no, exprs_nm, line_nm, rcv_cntry, pkg_status, position, description, event_time,
             CASE WHEN event_time IS NULL THEN 1 ELSE 0 END AS invalid_event_time, create_time, event_seq,
             lag(event_time) OVER w AS prev_event_time, lead(event_time) OVER w AS next_event_time,
             lag(description) OVER w AS prev_description, lead(description) OVER w AS next_description
      FROM s WINDOW w AS (PARTITION BY express_no ORDER BY event_seq))
SELECT express_no, min(event_seq) AS min_seq, max(event_seq) AS max_seq, count(*) AS n_rows, count(DISTINCT event_seq) AS n_distinct_seq
FROM q GROUP BY express_no HAVING min(event_seq) <> 1 OR max(event_seq) <> count(*) OR count(DISTINCT event_seq) <> count(*)
