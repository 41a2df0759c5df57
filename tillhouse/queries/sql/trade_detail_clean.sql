SELECT table_name, dt, count(*) AS raw_count, count(id) AS kept_count,
  raw_count - kept_count AS dropped_count
FROM (
  SELECT 'order_info' AS table_name, dt, id FROM order_feed
  UNION ALL SELECT 'order_detail', dt, id FROM dated_lines
  UNION ALL SELECT 'payment_info', payment_time::DATE, id FROM payment_info
  UNION ALL SELECT 'user_info', dt, id FROM user_info
  UNION ALL SELECT 'sku_info', dt, listed.id FROM sku_info LEFT JOIN listed USING (id, dt)
)
WHERE dt IS NOT NULL
GROUP BY table_name, dt
