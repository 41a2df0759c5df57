SELECT dt, count(*) AS order_count,
  count(*) FILTER (worth > total_amount) AS discounted_orders,
  count(*) FILTER (worth < total_amount) AS overcharged_orders,
  coalesce(sum(worth) FILTER (total_amount IS NOT NULL), 0) AS list_amount,
  coalesce(sum(worth - total_amount) FILTER (worth > total_amount), 0) AS discount_amount,
  discount_amount::DOUBLE / nullif(list_amount, 0) AS discount_rate
FROM (
  SELECT *, (SELECT sum(amount) FROM sold_lines WHERE order_id = placed.id) AS worth FROM placed
)
GROUP BY dt
