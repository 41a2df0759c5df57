SELECT * EXCLUDE (server_time, event_json, kv),
  -- Spark spells a character beyond U+FFFF as two escapes.
  array_to_string([
    if(unicode(c) > 65535,
      printf('\u%X\u%X', 55232 + (unicode(c) >> 10), 56320 + (unicode(c) & 1023)), c)
    FOR c IN string_split(event_json::VARCHAR, '')
  ], '') AS event_json,
  server_time
FROM events
