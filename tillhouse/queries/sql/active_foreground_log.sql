SELECT * EXCLUDE (server_time, event_json, event_name, kv),
  kv ->> 'push_id' AS push_id,
  kv ->> 'access' AS access,
  server_time
FROM events
WHERE event_name = 'active_foreground'
