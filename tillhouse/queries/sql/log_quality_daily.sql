WITH lines AS (
  SELECT *, row_number() OVER (PARTITION BY topic, line ORDER BY dt, log_id) AS arrival
  FROM (
    SELECT 'topic_start' AS topic, log_id, dt, line, readable, mid_id, app_time FROM starts
    UNION ALL
    SELECT 'topic_event', log_id, dt, line, doc IS NOT NULL, mid_id, app_time FROM uploads
  )
)
SELECT topic, dt, count(*) AS line_count,
  count(*) FILTER (NOT readable) AS unreadable_count,
  count(*) FILTER (readable AND coalesce(mid_id, '') = '') AS no_device_count,
  count(line) FILTER (arrival > 1) AS repeat_count,
  count(*) FILTER (
    try_cast(regexp_extract(app_time, '^-?[0-9]{1,18}$') AS BIGINT) < epoch_ms(dt)
  ) AS late_count
FROM lines
GROUP BY topic, dt
