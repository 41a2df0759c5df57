WITH activity AS (
  SELECT DISTINCT try_cast(line AS JSON) ->> '$.mid' AS mid_id, dt AS day
  FROM (
    SELECT line, dt FROM start_log
    UNION ALL
    SELECT line, dt FROM collected WHERE is_valid AND is_start
  )
),
devices AS (
  SELECT dt, date_trunc('week', dt)::DATE AS monday, mid_id,
    list(day) AS days, list(date_trunc('week', day)::DATE) AS weeks,
    min(day) AS first_day, max(day) AS last_day
  FROM (SELECT DISTINCT day AS dt FROM activity) JOIN activity ON day <= dt
  GROUP BY ALL
),
elements AS (
  SELECT dt, unnest(json_extract(try_cast(parts[2] AS JSON), '$.et[*]')) AS element
  FROM (
    SELECT dt, string_split(rtrim(line, '|'), '|') AS parts FROM event_log
    UNION ALL
    SELECT dt, parts FROM collected WHERE is_valid AND NOT is_start
  )
  WHERE len(parts) = 2
)
SELECT dt,
  count(*) FILTER (last_day = dt) AS day_count,
  count(*) FILTER (last_day >= monday) AS wk_count,
  count(*) FILTER (last_day >= date_trunc('month', dt)) AS mn_count,
  count(*) FILTER (len(days) = 1 AND last_day <= dt - 7) AS silent_count,
  count(*) FILTER (last_day <= dt - 7) AS wastage_count,
  count(*) FILTER (
    last_day >= monday
    AND (mid_id IS NULL OR (first_day < monday AND NOT list_contains(weeks, monday - 7)))
  ) AS back_count,
  count(*) FILTER (list_has_all(weeks, [monday, monday - 7, monday - 14])) AS three_week_count,
  count(*) FILTER (
    len([d FOR d IN days IF d >= dt - 6 AND list_has_all(days, [d + 1, d + 2])]) > 0
  ) AS three_day_count,
  (SELECT count(element ->> '$.en') FROM elements WHERE elements.dt = devices.dt) AS event_count
FROM devices
GROUP BY dt
