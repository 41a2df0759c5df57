SELECT version_name,
  row_number() OVER (
    PARTITION BY version_name ORDER BY device_count DESC, error_count DESC, error_brief
  )::INTEGER AS rank,
  * EXCLUDE (version_name)
FROM (
  SELECT version_name, kv ->> 'errorBrief' AS error_brief,
    count(DISTINCT nullif(mid_id, '')) AS device_count, count(*) AS error_count,
    min(dt) AS first_dt, min(kv ->> 'errorDetail') AS example_detail
  FROM events
  WHERE event_name = 'error' AND error_brief IS NOT NULL
  GROUP BY ALL
)
QUALIFY rank <= 5
