SELECT strftime(dt, '%Y-%m') AS mn, level,
  if(level >= 1, l.category1_id, NULL) AS category1_id,
  if(level >= 2, l.category2_id, NULL) AS category2_id,
  if(level >= 3, l.category3_id, NULL) AS category3_id,
  count(DISTINCT order_id) AS order_count, count(DISTINCT user_id) AS buyer_count,
  coalesce(sum(sku_num), 0)::BIGINT AS units, coalesce(sum(amount), 0) AS amount
FROM (SELECT *, unnest([0, 1, 2, 3]) AS level FROM categorised_lines) l
GROUP BY ALL
