SELECT stat_date, strftime(stat_date, '%Y-%m') AS stat_mn,
  tm_id AS sku_tm_id, category1_id AS sku_category1_id, category1_name AS sku_category1_name,
  count(*) AS buycount,
  count(*) FILTER (lines >= 2) AS buy_twice, buy_twice / buycount AS buy_twice_ratio,
  count(*) FILTER (lines >= 3) AS buy_three, buy_three / buycount AS buy_three_ratio
FROM (
  SELECT stat_date, tm_id, category1_id, category1_name, user_id, count(*) AS lines
  FROM (SELECT DISTINCT dt AS stat_date FROM sold_lines)
  JOIN categorised_lines ON dt BETWEEN date_trunc('month', stat_date) AND stat_date
  GROUP BY ALL
)
GROUP BY stat_date, tm_id, category1_id, category1_name
