-- Parcel tracking epoch milliseconds to UTC wall-clock seconds.
SELECT pkg_no, update_time,
       CASE WHEN trk_crt_time > 0 THEN CAST(to_timestamp(trk_crt_time // 1000) AT TIME ZONE 'UTC' AS TIMESTAMP) END AS trk_crt_ts,
       CASE WHEN trk_dly_time > 0 THEN CAST(to_timestamp(trk_dly_time // 1000) AT TIME ZONE 'UTC' AS TIMESTAMP) END AS trk_dly_ts,
       CASE WHEN trk_crt_time > 0 THEN CAST(hour(CAST(to_timestamp(trk_crt_time // 1000) AT TIME ZONE 'UTC' AS TIMESTAMP)) AS INTEGER) END AS trk_crt_hour
FROM parcel
