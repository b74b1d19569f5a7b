-- Row count and exact distinct counts over the newest tracking snapshots.
WITH e AS (SELECT * FROM trk_event t WHERE ds = (SELECT max(ds) FROM trk_event x WHERE x.feed = t.feed))
SELECT count(*) AS row_cnt, count(DISTINCT express_no) AS express_no_cnt, count(DISTINCT position) AS position_cnt,
       count(DISTINCT description) AS description_cnt, count(DISTINCT change_time) AS change_time_cnt,
       (SELECT count(*) FROM (SELECT DISTINCT express_no, change_time, position, description FROM e
         WHERE express_no IS NOT NULL AND change_time IS NOT NULL AND position IS NOT NULL AND description IS NOT NULL)) AS identity_cnt
FROM e
