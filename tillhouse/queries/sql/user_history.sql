WITH copies AS (
  SELECT *, dense_rank() OVER (ORDER BY dt) - row_number() OVER (
    PARTITION BY id, name, birthday, gender, email, user_level, create_time ORDER BY dt
  ) AS run
  FROM user_info
)
SELECT id, min(dt) AS start_date, max(dt) AS end_date,
  max(dt) = (SELECT max(dt) FROM user_info) AS is_current,
  name, birthday, gender, email, user_level, create_time
FROM copies
GROUP BY id, name, birthday, gender, email, user_level, create_time, run
