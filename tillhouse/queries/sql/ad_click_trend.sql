SELECT click_minute, ad_id, count(*) AS click_count
FROM clicks
WHERE received_at >= (
  SELECT time_bucket(INTERVAL 10 SECOND, max(received_at)) + INTERVAL 10 SECOND - INTERVAL 1 HOUR
  FROM ad_click_log
)
GROUP BY ALL
