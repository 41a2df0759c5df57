SELECT o.id AS order_id, o.user_id, o.create_time,
  min(payment_time) AS paid_at, paid_at IS NULL AS overdue
FROM placed o
LEFT JOIN payments p ON p.order_id = o.id AND p.total_amount > 0
  AND payment_time BETWEEN o.create_time AND o.create_time + INTERVAL 30 MINUTE
GROUP BY o.id, o.user_id, o.create_time
