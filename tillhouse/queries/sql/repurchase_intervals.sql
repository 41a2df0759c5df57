SELECT category1_id, count(*) AS repurchases, avg(gap) AS mean_days,
  quantile_disc(gap, 0.5)::INTEGER AS median_days,
  avg((gap <= 7)::INTEGER) AS within_week_share
FROM (
  SELECT category1_id, dt - lag(dt) OVER (PARTITION BY user_id, category1_id ORDER BY dt) AS gap
  FROM (SELECT DISTINCT user_id, category1_id, dt FROM categorised_lines)
  WHERE user_id IS NOT NULL AND category1_id IS NOT NULL
)
WHERE gap IS NOT NULL
GROUP BY category1_id
