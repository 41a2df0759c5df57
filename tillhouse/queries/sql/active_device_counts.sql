SELECT dt,
  count(*) FILTER (latest = dt) AS day_count,
  count(*) FILTER (latest >= monday) AS wk_count,
  count(*) FILTER (latest >= date_trunc('month', dt)) AS mn_count,
  if(isodow(dt) = 7, 'Y', 'N') AS is_weekend,
  if(dt = last_day(dt), 'Y', 'N') AS is_monthend
FROM (SELECT dt, monday, mid_id, max(day) AS latest FROM device_history GROUP BY ALL)
GROUP BY dt
