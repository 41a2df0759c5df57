SELECT dt, user_id,
  count(order_id) AS order_count, coalesce(sum(ordered), 0) AS order_amount,
  count(payment_id) AS payment_count, coalesce(sum(paid), 0) AS payment_amount,
  count(log_id) AS comment_count
FROM (
  SELECT dt, user_id::VARCHAR AS user_id, id AS order_id, total_amount AS ordered FROM placed
  UNION ALL BY NAME
  SELECT dt, user_id::VARCHAR AS user_id, id AS payment_id, total_amount AS paid FROM payments
  UNION ALL BY NAME
  SELECT dt, user_id, log_id FROM events WHERE event_name = 'comment'
)
GROUP BY ALL
