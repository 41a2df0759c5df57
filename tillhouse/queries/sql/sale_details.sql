SELECT s.dt, user_id, sku_id, gender,
  (
    date_diff('month', birthday, s.dt)
    + if(s.dt = last_day(s.dt) AND birthday = last_day(birthday), 0, (day(s.dt) - day(birthday)) / 31)
  ) / 12 AS age,
  user_level, price, sku_name, tm_id, category3_id, category2_id, category1_id,
  category3_name, category2_name, category1_name, spu_id, sku_num, order_count, order_amount
FROM (
  SELECT dt, user_id, sku_id,
    sum(sku_num)::BIGINT AS sku_num, count(*) AS order_count, sum(amount) AS order_amount
  FROM sold_lines
  GROUP BY ALL
) s
LEFT JOIN user_info u ON u.id = s.user_id AND u.dt = s.dt
LEFT JOIN listed ON listed.id = s.sku_id AND listed.dt = s.dt
