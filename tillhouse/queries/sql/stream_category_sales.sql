SELECT date_trunc('hour', create_time) AS hour_start, category1_id,
  count(DISTINCT order_id) AS order_count, count(*) AS line_count, coalesce(sum(amount), 0) AS amount
FROM categorised_lines
GROUP BY ALL
