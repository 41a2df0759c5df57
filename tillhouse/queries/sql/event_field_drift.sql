WITH listed_keys(event_name, keys) AS (
  VALUES
    ('display', 'action goodsid place extend1 category'),
    ('newsdetail', 'entry action goodsid showtype news_staytime loading_time type1 category'),
    ('loading', 'action loading_time loading_way extend1 extend2 type type1'),
    ('ad', 'entry action content detail source behavior newstype show_style'),
    ('notification', 'action type noti_type ap_time content'),
    ('active_foreground', 'push_id access'),
    ('active_background', 'active_source'),
    ('error', 'errorBrief errorDetail'),
    ('comment', 'comment_id userid p_comment_id content addtime other_id praise_count reply_count'),
    ('favorites', 'id course_id userid add_time'),
    ('praise', 'id userid target_id type add_time')
),
sizes AS (SELECT version_name, event_name, count(*) AS event_count FROM events GROUP BY ALL),
expected AS (
  SELECT version_name, event_name, unnest(string_split(keys, ' ')) AS field_name, true AS is_expected
  FROM sizes JOIN listed_keys USING (event_name)
),
carried AS (
  SELECT version_name, event_name, field_name,
    count(*) AS n, min(dt) AS first_dt, max(dt) AS last_dt
  FROM (SELECT *, unnest(list_distinct(json_keys(kv))) AS field_name FROM events)
  GROUP BY ALL
)
SELECT version_name, event_name, field_name, event_count,
  coalesce(n, 0) AS carried_count, first_dt, last_dt,
  CASE
    WHEN is_expected IS NULL THEN 'unexpected'
    WHEN n IS NULL THEN 'missing'
    WHEN n < event_count THEN 'partial'
    ELSE 'complete'
  END AS status
FROM (FROM expected FULL JOIN carried USING (version_name, event_name, field_name))
JOIN sizes USING (version_name, event_name)
