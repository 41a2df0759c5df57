SELECT * EXCLUDE (server_time, event_json, event_name, kv),
  kv ->> 'active_source' AS active_source,
  server_time
FROM events
WHERE event_name = 'active_background'
