-- Duplicate event groups over the newest snapshots, NULL equal to NULL.
WITH e AS (SELECT * FROM trk_event t WHERE ds = (SELECT max(ds) FROM trk_event x WHERE x.feed = t.feed)),
g AS (SELECT count(*) AS n FROM e GROUP BY express_no, change_time, position, description HAVING count(*) > 1)
SELECT count(*) AS dup_groups, coalesce(sum(n - 1), 0) AS surplus_rows, coalesce(sum(n), 0) AS rows_involved FROM g
