SELECT * EXCLUDE (server_time, event_json, event_name, kv),
  kv ->> 'action' AS action,
  coalesce(kv ->> 'noti_type', kv ->> 'type') AS noti_type,
  kv ->> 'ap_time' AS ap_time,
  kv ->> 'content' AS content,
  server_time
FROM events
WHERE event_name = 'notification'
