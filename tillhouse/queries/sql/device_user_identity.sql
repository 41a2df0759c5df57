WITH RECURSIVE links AS (
  SELECT DISTINCT mid_id, user_id FROM starts WHERE mid_id <> '' AND user_id <> ''
),
reached(group_id, kind, node_id) AS (
  SELECT DISTINCT user_id, 'user', user_id FROM links
  UNION
  SELECT group_id, next_kind, next_id
  FROM reached JOIN (
    SELECT 'user' AS kind, user_id AS node_id, 'device' AS next_kind, mid_id AS next_id FROM links
    UNION ALL
    SELECT 'device', mid_id, 'user', user_id FROM links
  ) USING (kind, node_id)
)
SELECT *,
  count(*) FILTER (kind = 'device') OVER (PARTITION BY group_id) AS device_count,
  count(*) FILTER (kind = 'user') OVER (PARTITION BY group_id) AS user_count
FROM (SELECT kind, node_id, min(group_id) AS group_id FROM reached GROUP BY ALL)
