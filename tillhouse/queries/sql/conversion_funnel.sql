SELECT dt,
  count(DISTINCT device) AS visitors,
  count(DISTINCT buyer) AS order_users,
  order_users / nullif(visitors, 0) AS order_ratio,
  count(DISTINCT payer) AS payment_users,
  payment_users / nullif(order_users, 0) AS payment_ratio
FROM (
  SELECT dt, [mid_id] AS device FROM starts
  UNION ALL BY NAME SELECT dt, [user_id] AS buyer FROM placed
  UNION ALL BY NAME SELECT dt, [user_id] AS payer FROM payments
)
GROUP BY dt
