SELECT click_date, province,
  row_number() OVER (PARTITION BY click_date, province ORDER BY count(*) DESC, ad_id)::INTEGER AS rank,
  ad_id, count(*) AS click_count
FROM accepted_clicks
GROUP BY click_date, province, ad_id
QUALIFY rank <= 3
