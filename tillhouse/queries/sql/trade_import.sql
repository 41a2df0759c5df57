WITH copy_days AS (SELECT list(DISTINCT dt) AS days FROM sku_info)
SELECT table_name, dt, count(*) AS row_count, count(DISTINCT id) AS id_count
FROM (
  SELECT 'order_info' AS table_name, dt, id FROM order_feed
  UNION ALL SELECT 'order_detail', dt, id FROM dated_lines
  UNION ALL SELECT 'payment_info', payment_time::DATE, id FROM payment_info
  UNION ALL SELECT 'user_info', dt, id FROM user_info
  UNION ALL SELECT 'sku_info', dt, id FROM sku_info
  UNION ALL SELECT 'base_category1', unnest((SELECT days FROM copy_days)), id FROM base_category1
  UNION ALL SELECT 'base_category2', unnest((SELECT days FROM copy_days)), id FROM base_category2
  UNION ALL SELECT 'base_category3', unnest((SELECT days FROM copy_days)), id FROM base_category3
)
WHERE dt IS NOT NULL
GROUP BY ALL
