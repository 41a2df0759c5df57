SELECT dt, ad_source, show_style,
  count(*) FILTER (action IN ('1', '2')) AS requests,
  count(*) FILTER (action IN ('1', '2') AND content = '2') AS failed_requests,
  count(*) FILTER (action = '4') AS impressions,
  count(*) FILTER (action = '5') AS click_count,
  count(DISTINCT nullif(mid_id, '')) FILTER (action = '4') AS devices_reached,
  click_count / nullif(impressions, 0) AS click_rate
FROM (
  SELECT dt, mid_id, kv ->> 'source' AS ad_source, kv ->> 'show_style' AS show_style,
    kv ->> 'action' AS action, kv ->> 'content' AS content
  FROM events
  WHERE event_name = 'ad'
)
GROUP BY dt, ad_source, show_style
