SELECT day AS dt, count(*) FILTER (is_new) AS new_count, count(*) AS day_count,
  new_count / day_count AS new_share
FROM (SELECT day, day = min(day) OVER (PARTITION BY mid_id) AS is_new FROM device_days)
GROUP BY day
