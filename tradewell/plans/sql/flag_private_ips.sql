-- Distinct trimmed registration IPs flagged private or reserved by prefix, with user counts.
WITH u AS (SELECT trim(reg_ip, chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)) AS ip, user_id FROM user_acct WHERE reg_ip IS NOT NULL AND trim(reg_ip, chr(32)||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)) <> '')
SELECT ip,
  CASE WHEN ip = '::1' OR starts_with(ip, '10.') OR starts_with(ip, '192.168.') OR starts_with(ip, '127.')
         OR starts_with(ip, '0.') OR starts_with(ip, '169.254.') OR starts_with(ip, '198.18.') OR starts_with(ip, '198.19.')
         OR starts_with(ip, '198.51.100.') OR starts_with(ip, '203.0.113.') OR starts_with(ip, '224.') OR starts_with(ip, '240.')
         OR regexp_matches(ip, '^172\.(1[6-9]|2[0-9]|3[01])\.') THEN 1 ELSE 0 END AS is_private,
  count(DISTINCT user_id) AS n_users
FROM u GROUP BY ip
