SELECT * EXCLUDE (server_time, line, doc),
  -- Spark spells a character beyond U+FFFF as two escapes.
  array_to_string([
    if(unicode(c) > 65535,
      printf('\u%X\u%X', 55232 + (unicode(c) >> 10), 56320 + (unicode(c) & 1023)), c)
    FOR c IN string_split(coalesce(doc ->> 'et', ''), '')
  ], '') AS ops,
  coalesce(json_array_length(doc, '$.et'), 0)::INTEGER AS element_count,
  server_time
FROM uploads
