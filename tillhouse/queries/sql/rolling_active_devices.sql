SELECT dt,
  count(*) FILTER (latest = dt) AS devices_1d,
  count(*) FILTER (latest >= dt - 6) AS devices_7d,
  count(*) FILTER (latest >= dt - 29) AS devices_30d,
  devices_1d / devices_30d AS stickiness
FROM (SELECT dt, mid_id, max(day) AS latest FROM device_history GROUP BY ALL)
GROUP BY dt
