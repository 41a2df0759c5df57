SELECT dt, (monday - 14) || '_' || (monday + 6) AS wk_dt,
  count(*) FILTER (weeks = 3) AS continuity_count
FROM (
  SELECT dt, monday, mid_id, count(DISTINCT date_trunc('week', day)) AS weeks
  FROM device_history
  WHERE day >= monday - 14
  GROUP BY ALL
)
GROUP BY dt, monday
