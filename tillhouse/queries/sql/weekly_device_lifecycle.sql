WITH devices AS (
  SELECT mid_id, list(DISTINCT date_trunc('week', day)::DATE) AS weeks
  FROM device_days WHERE mid_id IS NOT NULL GROUP BY ALL
),
states AS (
  SELECT monday, list_contains(weeks, monday) AS active,
    list_contains(weeks, monday - 7) AS was_active, list_min(weeks) = monday AS is_new
  FROM (SELECT DISTINCT unnest(weeks) AS monday FROM devices) JOIN devices ON list_min(weeks) <= monday
)
SELECT monday,
  count(*) FILTER (active) AS active_count,
  count(*) FILTER (is_new) AS new_count,
  count(*) FILTER (active AND was_active) AS retained_count,
  count(*) FILTER (active AND NOT was_active AND NOT is_new) AS returned_count,
  count(*) FILTER (was_active AND NOT active) AS lapsed_count
FROM states
GROUP BY monday
