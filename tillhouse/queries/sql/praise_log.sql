SELECT * EXCLUDE (server_time, event_json, event_name, kv),
  try_cast(regexp_extract(kv ->> 'id', '^-?[0-9]{1,18}$') AS BIGINT) AS id,
  try_cast(regexp_extract(kv ->> 'userid', '^-?[0-9]{1,18}$') AS BIGINT) AS userid,
  try_cast(regexp_extract(kv ->> 'target_id', '^-?[0-9]{1,18}$') AS BIGINT) AS target_id,
  try_cast(regexp_extract(kv ->> 'type', '^-?[0-9]{1,18}$') AS BIGINT) AS type,
  kv ->> 'add_time' AS add_time,
  server_time
FROM events
WHERE event_name = 'praise'
