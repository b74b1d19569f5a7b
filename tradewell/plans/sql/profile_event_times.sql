-- Valid, invalid and missing tracking time texts over the newest snapshots.
WITH e AS (SELECT change_time FROM trk_event t WHERE ds = (SELECT max(ds) FROM trk_event x WHERE x.feed = t.feed)),
c AS (SELECT change_time IS NULL OR trim(change_time) = '' AS missing,
             regexp_matches(substr(change_time, 1, 19), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
             AND try_strptime(substr(change_time, 1, 19), '%Y-%m-%d %H:%M:%S') IS NOT NULL AS valid FROM e)
SELECT count(*) AS row_cnt, count(*) FILTER (WHERE missing) AS missing_cnt,
       count(*) FILTER (WHERE NOT missing AND coalesce(valid, false)) AS valid_cnt,
       count(*) FILTER (WHERE NOT missing AND NOT coalesce(valid, false)) AS invalid_cnt
FROM c
