SELECT dt, monday || '_' || (monday + 6) AS wk_dt,
  count(*) FILTER (this_week AND (mid_id IS NULL OR (earlier AND NOT last_week))) AS back_count
FROM (
  SELECT dt, monday, mid_id,
    bool_or(day >= monday) AS this_week,
    bool_or(day BETWEEN monday - 7 AND monday - 1) AS last_week,
    bool_or(day < monday) AS earlier
  FROM device_history
  GROUP BY dt, monday, mid_id
)
GROUP BY dt, monday
