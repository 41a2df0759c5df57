WITH RECURSIVE comments AS (
  SELECT
    try_cast(regexp_extract(kv ->> 'comment_id', '^-?[0-9]{1,18}$') AS BIGINT) AS comment_id,
    try_cast(regexp_extract(kv ->> 'p_comment_id', '^-?[0-9]{1,18}$') AS BIGINT) AS parent_id
  FROM events
  WHERE event_name = 'comment' AND comment_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY log_id, position) = 1
),
threads(comment_id, root_id, depth) AS (
  SELECT comment_id, comment_id, 0 FROM comments
  WHERE coalesce(parent_id, 0) = 0 OR parent_id NOT IN (SELECT comment_id FROM comments)
  UNION ALL
  SELECT reply.comment_id, root_id, depth + 1
  FROM threads JOIN comments reply ON reply.parent_id = threads.comment_id AND reply.parent_id <> 0
)
SELECT comment_id, root_id, depth, nullif(count(root_id) OVER (PARTITION BY root_id), 0) AS thread_size
FROM comments LEFT JOIN threads USING (comment_id)
