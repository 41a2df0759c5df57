SELECT * EXCLUDE (server_time, event_json, event_name, kv),
  try_cast(regexp_extract(kv ->> 'comment_id', '^-?[0-9]{1,18}$') AS BIGINT) AS comment_id,
  try_cast(regexp_extract(kv ->> 'userid', '^-?[0-9]{1,18}$') AS BIGINT) AS userid,
  try_cast(regexp_extract(kv ->> 'p_comment_id', '^-?[0-9]{1,18}$') AS BIGINT) AS p_comment_id,
  kv ->> 'content' AS content,
  kv ->> 'addtime' AS addtime,
  try_cast(regexp_extract(kv ->> 'other_id', '^-?[0-9]{1,18}$') AS BIGINT) AS other_id,
  try_cast(regexp_extract(kv ->> 'praise_count', '^-?[0-9]{1,18}$') AS BIGINT) AS praise_count,
  try_cast(regexp_extract(kv ->> 'reply_count', '^-?[0-9]{1,18}$') AS BIGINT) AS reply_count,
  server_time
FROM events
WHERE event_name = 'comment'
