SELECT * EXCLUDE (server_time, event_json, event_name, kv),
  kv ->> 'action' AS action,
  kv ->> 'loading_time' AS loading_time,
  kv ->> 'loading_way' AS loading_way,
  kv ->> 'extend1' AS extend1,
  kv ->> 'extend2' AS extend2,
  kv ->> 'type' AS type,
  kv ->> 'type1' AS type1,
  server_time
FROM events
WHERE event_name = 'loading'
