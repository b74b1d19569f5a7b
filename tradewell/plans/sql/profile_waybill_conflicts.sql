-- Waybills whose parcel rows disagree on carrier, line or country.
WITH c AS (SELECT trk_no, count(DISTINCT nullif(trim(exprs_nm), '')) AS a, count(DISTINCT nullif(trim(line_nm), '')) AS b,
                  count(DISTINCT nullif(trim(rcv_cntry), '')) AS c FROM parcel WHERE trk_no IS NOT NULL GROUP BY trk_no)
SELECT 'exprs_nm' AS attribute, count(*) AS key_cnt, count(*) FILTER (WHERE a > 1) AS conflict_keys FROM c
UNION ALL SELECT 'line_nm', count(*), count(*) FILTER (WHERE b > 1) FROM c
UNION ALL SELECT 'rcv_cntry', count(*), count(*) FILTER (WHERE c.c > 1) FROM c
UNION ALL SELECT 'any', count(*), count(*) FILTER (WHERE greatest(a, b, c.c) > 1) FROM c
