-- Typed session, page, engagement and search fields of every app event.
WITH e AS (SELECT *, CAST(to_timestamp(event_timestamp // 1000000) AT TIME ZONE 'UTC' AS TIMESTAMP) AS ts FROM app_event)
SELECT event_name, user_pseudo_id, user_id, platform, ts AS event_time, CAST(hour(ts) AS INTEGER) AS event_hour,
  coalesce(list_filter(event_params, lambda x: x.key = 'ga_session_id')[1].value.int_value,
           TRY_CAST(list_filter(event_params, lambda x: x.key = 'ga_session_id')[1].value.string_value AS BIGINT)) AS ga_session_id,
  coalesce(list_filter(event_params, lambda x: x.key = 'ga_session_number')[1].value.int_value,
           TRY_CAST(list_filter(event_params, lambda x: x.key = 'ga_session_number')[1].value.string_value AS BIGINT)) AS ga_session_number,
  coalesce(list_filter(event_params, lambda x: x.key = 'engagement_time_msec')[1].value.int_value,
           TRY_CAST(list_filter(event_params, lambda x: x.key = 'engagement_time_msec')[1].value.string_value AS BIGINT)) AS engagement_time_msec,
  list_filter(event_params, lambda x: x.key = 'page_location')[1].value.string_value AS page_location,
  list_filter(event_params, lambda x: x.key = 'page_title')[1].value.string_value AS page_title,
  list_filter(event_params, lambda x: x.key = 'search_term')[1].value.string_value AS search_term,
  geo.country AS geo_country, device.category AS device_category
FROM e
