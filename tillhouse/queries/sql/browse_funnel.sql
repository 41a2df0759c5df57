WITH steps AS (
  SELECT dt, (mid_id, sku_id) AS journey, event_name, action, ett FROM product_events
  WHERE mid_id <> '' AND ett IS NOT NULL AND sku_id IS NOT NULL
),
shown AS (
  SELECT dt, journey, min(ett) AS since FROM steps
  WHERE event_name = 'display' AND action = '1' GROUP BY ALL
),
clicked AS (
  SELECT dt, journey, min(ett) AS since FROM steps JOIN shown USING (dt, journey)
  WHERE event_name = 'display' AND action = '2' AND ett >= shown.since GROUP BY ALL
),
viewed AS (
  SELECT dt, journey, min(ett) AS since FROM steps JOIN clicked USING (dt, journey)
  WHERE event_name = 'newsdetail' AND action = '2' AND ett >= clicked.since GROUP BY ALL
),
favorited AS (
  SELECT dt, journey, min(ett) AS since FROM steps JOIN viewed USING (dt, journey)
  WHERE event_name = 'favorites' AND ett >= viewed.since GROUP BY ALL
)
SELECT dt, count(*) AS shown, count(clicked.since) AS clicked, count(viewed.since) AS viewed,
  count(favorited.since) AS favorited
FROM shown
LEFT JOIN clicked USING (dt, journey)
LEFT JOIN viewed USING (dt, journey)
LEFT JOIN favorited USING (dt, journey)
GROUP BY dt
