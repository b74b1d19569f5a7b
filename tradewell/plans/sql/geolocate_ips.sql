-- Distinct registration IPs with the location text of the IPv4 range holding them.
WITH u AS (SELECT DISTINCT trim(reg_ip, chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)) AS ip FROM user_acct WHERE reg_ip IS NOT NULL AND trim(reg_ip, chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)) <> ''),
p AS (SELECT ip, regexp_extract(ip, '^([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)$', ['a', 'b', 'c', 'd']) AS s FROM u),
n AS (SELECT ip, CASE WHEN s.a <> '' AND length(ltrim(s.a, '0')) <= 3 AND length(ltrim(s.b, '0')) <= 3
                        AND length(ltrim(s.c, '0')) <= 3 AND length(ltrim(s.d, '0')) <= 3
                        AND TRY_CAST(s.a AS BIGINT) <= 255 AND TRY_CAST(s.b AS BIGINT) <= 255
                        AND TRY_CAST(s.c AS BIGINT) <= 255 AND TRY_CAST(s.d AS BIGINT) <= 255
                   THEN TRY_CAST(s.a AS BIGINT) * 16777216 + TRY_CAST(s.b AS BIGINT) * 65536 + TRY_CAST(s.c AS BIGINT) * 256 + TRY_CAST(s.d AS BIGINT) END AS ip_num
      FROM p)
SELECT n.ip, n.ip_num, coalesce(r.location, '未知') AS location, r.detail,
       CASE WHEN r.ip_from IS NOT NULL THEN 1 ELSE 0 END AS is_hit
FROM n LEFT JOIN ip_block r ON n.ip_num BETWEEN r.ip_from AND r.ip_to
