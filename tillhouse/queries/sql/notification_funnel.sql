SELECT dt, coalesce(kv ->> 'noti_type', kv ->> 'type') AS noti_type,
  count(*) FILTER (action = '1') AS made,
  count(*) FILTER (action = '2') AS shown,
  count(*) FILTER (action = '3') AS opened,
  count(DISTINCT mid_id) FILTER (action = '3' AND mid_id <> '') AS opening_devices,
  opened / nullif(shown, 0) AS open_rate
FROM (SELECT *, kv ->> 'action' AS action FROM events WHERE event_name = 'notification')
GROUP BY dt, noti_type
