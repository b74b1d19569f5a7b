-- Per feed: raw tracking texts matching e-mail or phone patterns.
WITH e AS (SELECT feed, description FROM trk_event t WHERE ds = (SELECT max(ds) FROM trk_event x WHERE x.feed = t.feed)),
m AS (SELECT feed,
        coalesce(regexp_matches(description, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}'), false) AS em,
        coalesce(regexp_matches(description, '\+[0-9][0-9() .-]{6,}[0-9]'), false) AS ip,
        coalesce(regexp_matches(description, '([0-9][ .()-]?){9,14}[0-9]'), false) AS ln FROM e)
SELECT feed, count(*) AS total_rows, count(*) FILTER (WHERE em) AS email_rows, count(*) FILTER (WHERE ip) AS intl_phone_rows,
       count(*) FILTER (WHERE ln) AS long_number_rows, count(*) FILTER (WHERE em OR ip OR ln) AS any_rows
FROM m GROUP BY feed
