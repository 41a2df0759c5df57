WITH runs AS (
  SELECT mid_id, count(*) AS length, max(day) AS run_end
  FROM (
    SELECT *, day - row_number() OVER (PARTITION BY mid_id ORDER BY day)::INTEGER AS run
    FROM device_days
  )
  GROUP BY mid_id, run
),
totals AS (
  SELECT mid_id, min(dt) AS first_dt, max(dt) AS last_dt,
    count(DISTINCT dt) AS active_days, count(*) AS start_count,
    last(version_name ORDER BY dt, log_id) FILTER (version_name IS NOT NULL) AS version_name,
    (SELECT max(dt) FROM start_log) AS today
  FROM starts
  GROUP BY mid_id
)
SELECT mid_id, first_dt, last_dt, active_days, start_count,
  max(length) AS longest_streak,
  max(if(run_end = today, length, 0)) AS current_streak,
  version_name,
  CASE WHEN last_dt > today - 7 THEN 'active' WHEN active_days = 1 THEN 'silent' ELSE 'churned' END
    AS state
FROM totals JOIN runs USING (mid_id)
GROUP BY ALL
