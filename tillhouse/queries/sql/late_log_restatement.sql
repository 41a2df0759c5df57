WITH lines AS (
  SELECT mid_id, dt, false AS is_late FROM starts
  UNION ALL
  SELECT try_cast(line AS JSON) ->> '$.mid', dt, true FROM collected
  WHERE is_valid AND is_start AND dt IN (SELECT dt FROM start_log)
),
dated AS (
  SELECT [mid_id] AS device, dt, is_late,
    min(dt) FILTER (NOT is_late) OVER (PARTITION BY mid_id) AS first_before,
    min(dt) OVER (PARTITION BY mid_id) AS first_after
  FROM lines
)
SELECT dt,
  count(*) FILTER (is_late) AS late_lines,
  count(DISTINCT device) FILTER (NOT is_late) AS active_before,
  count(DISTINCT device) AS active_after,
  count(DISTINCT device) FILTER (dt = first_before) AS new_before,
  count(DISTINCT device) FILTER (dt = first_after) AS new_after
FROM dated
GROUP BY dt
