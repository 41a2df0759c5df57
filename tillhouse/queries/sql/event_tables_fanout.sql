SELECT event_name, dt, count(log_id) AS row_count, count(DISTINCT mid_id) AS device_count
FROM (
  SELECT dt, unnest([
    'display', 'newsdetail', 'loading', 'ad', 'notification', 'active_foreground',
    'active_background', 'comment', 'favorites', 'praise', 'error'
  ]) AS event_name
  FROM (SELECT DISTINCT dt FROM event_log)
)
LEFT JOIN events USING (event_name, dt)
GROUP BY ALL
