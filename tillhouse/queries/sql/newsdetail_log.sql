SELECT * EXCLUDE (server_time, event_json, event_name, kv),
  kv ->> 'entry' AS entry,
  kv ->> 'action' AS action,
  kv ->> 'goodsid' AS goodsid,
  kv ->> 'showtype' AS showtype,
  kv ->> 'news_staytime' AS news_staytime,
  kv ->> 'loading_time' AS loading_time,
  kv ->> 'type1' AS type1,
  kv ->> 'category' AS category,
  server_time
FROM events
WHERE event_name = 'newsdetail'
