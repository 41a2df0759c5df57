SELECT dt, (dt - 6) || '_' || dt AS wk_dt,
  count(*) FILTER (
    len([d FOR d IN days IF list_has_all(days, [d + 1, d + 2])]) > 0
  ) AS continuity_count
FROM (SELECT dt, mid_id, list(day) AS days FROM device_history WHERE day >= dt - 6 GROUP BY ALL)
GROUP BY dt
