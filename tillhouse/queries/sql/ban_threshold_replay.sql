WITH replayed AS (
  SELECT threshold, user_id, batch_end,
    min(batch_end) FILTER (so_far >= threshold) OVER (PARTITION BY threshold, user_id) AS banned_at,
    try_cast(regexp_extract(user_id, '^-?[0-9]{1,18}$') AS BIGINT)
      IN (SELECT user_id FROM order_info) AS is_buyer
  FROM (SELECT *, unnest([3, 5, 10, 20]) AS threshold FROM counted_clicks)
)
SELECT threshold,
  count(DISTINCT user_id) FILTER (banned_at IS NOT NULL) AS banned_users,
  count(DISTINCT user_id) FILTER (banned_at IS NOT NULL AND is_buyer) AS banned_buyers,
  count(user_id) FILTER (banned_at IS NULL OR batch_end <= banned_at) AS accepted_clicks,
  count(user_id) FILTER (batch_end > banned_at) AS refused_clicks
FROM (SELECT unnest([3, 5, 10, 20]) AS threshold) LEFT JOIN replayed USING (threshold)
GROUP BY threshold
