SELECT * EXCLUDE (server_time, event_json, event_name, kv),
  kv ->> 'errorBrief' AS error_brief,
  kv ->> 'errorDetail' AS error_detail,
  server_time
FROM events
WHERE event_name = 'error'
