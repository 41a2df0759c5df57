WITH dated AS (
  SELECT user_id, total_amount, date_trunc('week', dt)::DATE AS week,
    min(week) OVER (PARTITION BY user_id) AS cohort_monday, max(week) OVER () AS latest_week
  FROM placed
  WHERE user_id IS NOT NULL
),
cohort_weeks AS (
  SELECT cohort_monday, cohort_size,
    unnest(range((latest_week - cohort_monday) // 7 + 1))::INTEGER AS week_offset
  FROM (SELECT cohort_monday, latest_week, count(DISTINCT user_id) AS cohort_size FROM dated GROUP BY ALL)
),
weekly AS (
  SELECT c.cohort_monday, week_offset, cohort_size,
    count(DISTINCT user_id) AS buyer_count, coalesce(sum(total_amount), 0) AS amount
  FROM cohort_weeks c
  LEFT JOIN dated d ON d.cohort_monday = c.cohort_monday AND week = c.cohort_monday + 7 * week_offset
  GROUP BY ALL
)
SELECT *, sum(amount) OVER (PARTITION BY cohort_monday ORDER BY week_offset) AS cumulative_amount,
  cumulative_amount::DOUBLE / cohort_size AS value_per_buyer
FROM weekly
