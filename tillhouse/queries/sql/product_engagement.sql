SELECT sku_id,
  count(*) FILTER (event_name = 'display' AND action = '1') AS impressions,
  count(*) FILTER (event_name = 'display' AND action = '2') AS click_count,
  count(*) FILTER (event_name = 'newsdetail' AND action = '2') AS page_views,
  count(*) FILTER (event_name = 'favorites') AS favorites,
  count(order_id) AS order_count,
  click_count / nullif(impressions, 0) AS click_rate
FROM (SELECT * FROM product_events UNION ALL BY NAME SELECT * FROM baskets)
WHERE sku_id IS NOT NULL
GROUP BY sku_id
HAVING impressions + click_count + page_views + favorites + order_count > 0
