SELECT * EXCLUDE (server_time, event_json, event_name, kv),
  kv ->> 'action' AS action,
  kv ->> 'goodsid' AS goodsid,
  kv ->> 'place' AS place,
  kv ->> 'extend1' AS extend1,
  kv ->> 'category' AS category,
  server_time
FROM events
WHERE event_name = 'display'
