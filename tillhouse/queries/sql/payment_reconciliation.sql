SELECT coalesce(o.id, p.order_id) AS order_id, o.total_amount AS order_amount,
  coalesce(p.number, 0) AS payment_count, coalesce(p.amount, 0) AS paid_amount,
  CASE
    WHEN o.id IS NULL THEN 'unknown_order'
    WHEN payment_count = 0 THEN 'unpaid'
    WHEN order_amount IS NULL THEN 'no_amount'
    WHEN paid_amount = order_amount THEN 'paid'
    WHEN paid_amount < order_amount THEN 'underpaid'
    ELSE 'overpaid'
  END AS status
FROM order_info o
FULL JOIN (
  SELECT order_id, count(*) AS number, sum(total_amount) AS amount
  FROM (SELECT DISTINCT * FROM payments)
  GROUP BY ALL
) p ON p.order_id = o.id
