-- One summary row per waybill of the sequenced events.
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
      FROM s WINDOW w AS (PARTITION BY express_no ORDER BY event_seq)),
raw AS (SELECT express_no, count(*) AS n FROM j GROUP BY express_no),
c AS (SELECT trk_no, count(DISTINCT nullif(trim(exprs_nm), '')) AS a, count(DISTINCT nullif(trim(line_nm), '')) AS b,
             count(DISTINCT nullif(trim(rcv_cntry), '')) AS c FROM parcel WHERE trk_no IS NOT NULL GROUP BY trk_no),
agg AS (SELECT express_no, count(*) AS node_count, min(event_time) AS first_event_time, max(event_time) AS last_event_time,
               arg_min_null(description, event_seq) FILTER (WHERE invalid_event_time = 0) AS first_description,
               arg_max_null(description, event_seq) FILTER (WHERE invalid_event_time = 0) AS last_description,
               count(*) FILTER (WHERE description IS NULL OR trim(description) = '') AS missing_description_count,
               count(*) FILTER (WHERE invalid_event_time = 1) AS missing_event_time_count
        FROM q GROUP BY express_no)
SELECT a.express_no, f.exprs_nm, f.line_nm, f.rcv_cntry, f.pkg_status, a.node_count, a.first_event_time, a.last_event_time,
       CASE WHEN a.first_event_time IS NOT NULL
            THEN ((2 * date_diff('second', a.first_event_time, a.last_event_time) + 36) // 72) / 100.0 END AS total_elapsed_hours,
       a.first_description, a.last_description, a.missing_description_count, a.missing_event_time_count,
       r.n - a.node_count AS exact_duplicate_count,
       CASE WHEN greatest(c.a, c.b, c.c) > 1 THEN 1 ELSE 0 END AS metadata_conflict_flag
FROM agg a JOIN q f ON f.express_no = a.express_no AND f.event_seq = 1
LEFT JOIN raw r ON r.express_no = a.express_no LEFT JOIN c ON c.trk_no = a.express_no
