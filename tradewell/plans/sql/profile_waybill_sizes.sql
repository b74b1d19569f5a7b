-- Distribution of newest-snapshot rows per waybill, interpolated percentiles.
WITH e AS (SELECT express_no FROM trk_event t WHERE ds = (SELECT max(ds) FROM trk_event x WHERE x.feed = t.feed)),
s AS (SELECT express_no, count(*) AS n FROM e WHERE express_no IS NOT NULL GROUP BY express_no)
SELECT count(*) AS waybill_cnt, min(n) AS min_rows, quantile_cont(n, 0.5) AS p50, quantile_cont(n, 0.9) AS p90,
       quantile_cont(n, 0.99) AS p99, max(n) AS max_rows FROM s
