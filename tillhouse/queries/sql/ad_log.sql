SELECT * EXCLUDE (server_time, event_json, event_name, kv),
  kv ->> 'entry' AS entry,
  kv ->> 'action' AS action,
  kv ->> 'content' AS content,
  kv ->> 'detail' AS detail,
  kv ->> 'source' AS ad_source,
  kv ->> 'behavior' AS behavior,
  kv ->> 'newstype' AS newstype,
  kv ->> 'show_style' AS show_style,
  server_time
FROM events
WHERE event_name = 'ad'
