SELECT click_date, province,
  row_number() OVER (
    PARTITION BY click_date, province ORDER BY count(DISTINCT city) DESC, ad_id
  )::INTEGER AS rank,
  ad_id, count(DISTINCT city) AS city_count
FROM accepted_clicks
GROUP BY click_date, province, ad_id
QUALIFY rank <= 3
