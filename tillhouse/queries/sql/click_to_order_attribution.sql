SELECT p.order_id, p.sku_id, p.user_id, p.amount, c.ett AS click_ms, c.mid_id, c.place
FROM (
  SELECT order_id, sku_id, user_id, epoch_us(create_time) AS micros, coalesce(sum(amount), 0) AS amount
  FROM sold_lines WHERE sku_id IS NOT NULL GROUP BY ALL
) p
LEFT JOIN (SELECT * FROM product_events WHERE event_name = 'display' AND action = '2') c
  ON c.sku_id = p.sku_id
  AND try_cast(regexp_extract(c.user_id, '^-?[0-9]{1,18}$') AS BIGINT) = p.user_id
  AND c.ett::HUGEINT * 1000 BETWEEN p.micros - 86400000000 AND p.micros
QUALIFY row_number() OVER (
  PARTITION BY p.order_id, p.sku_id ORDER BY c.ett DESC, c.log_id DESC, c.position DESC
) = 1
