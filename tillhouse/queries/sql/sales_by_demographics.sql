SELECT strftime(dt, '%Y-%m') AS mn, gender,
  if(birthday <= dt, age // 10 * 10, NULL)::INTEGER AS age_band, user_level,
  count(*) AS order_count, count(DISTINCT user_id) AS buyer_count,
  coalesce(sum(total_amount), 0) AS amount
FROM (
  SELECT o.*, gender, birthday, user_level,
    year(o.dt) - year(birthday) - (strftime(o.dt, '%m%d') < strftime(birthday, '%m%d'))::INTEGER AS age
  FROM placed o LEFT JOIN user_info u ON u.id = o.user_id AND u.dt = o.dt
)
GROUP BY ALL
