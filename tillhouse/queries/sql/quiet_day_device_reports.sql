WITH calendar AS (
  SELECT unnest(generate_series(min(dt) - 1, max(dt) + 14, INTERVAL 1 DAY))::DATE AS dt
  FROM start_log
),
devices AS (
  SELECT dt, date_trunc('week', dt)::DATE AS monday, mid_id,
    list(day) AS days, list(date_trunc('week', day)::DATE) AS weeks,
    min(day) AS first_day, max(day) AS last_day
  FROM calendar JOIN device_days ON day <= dt
  GROUP BY ALL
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
  ) AS three_day_count
FROM calendar LEFT JOIN devices USING (dt)
GROUP BY dt
