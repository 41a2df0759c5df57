WITH comments AS (
  SELECT dt, count(*) AS comment_count FROM events WHERE event_name = 'comment' GROUP BY dt
),
days AS (SELECT dt FROM gmv UNION SELECT dt FROM comments),
sales AS (SELECT dt, count(*) AS line_count, sum(amount) AS line_amount FROM sold_lines GROUP BY dt),
buyers AS (
  SELECT dt, count(*) AS brand_buyers, count(*) FILTER (lines >= 2) AS repeat_buyers
  FROM (
    SELECT days.dt, user_id, tm_id, category1_id, count(*) AS lines
    FROM days JOIN categorised_lines l ON l.dt BETWEEN date_trunc('month', days.dt) AND days.dt
    GROUP BY ALL
  )
  GROUP BY dt
)
SELECT dt,
  coalesce(gmv_count, 0) AS gmv_count, coalesce(gmv_amount, 0) AS gmv_amount,
  coalesce(payment_amount, 0) AS payment_amount, coalesce(comment_count, 0) AS comment_count,
  coalesce(line_count, 0) AS line_count, coalesce(line_amount, 0) AS line_amount,
  coalesce(brand_buyers, 0) AS brand_buyers, coalesce(repeat_buyers, 0) AS repeat_buyers
FROM days
LEFT JOIN gmv USING (dt)
LEFT JOIN comments USING (dt)
LEFT JOIN sales USING (dt)
LEFT JOIN buyers USING (dt)
