WITH run AS (SELECT max(dt) AS day FROM user_info),
own_starts AS (
  SELECT try_cast(regexp_extract(user_id, '^-?[0-9]{1,18}$') AS BIGINT) AS account, *
  FROM starts WHERE dt <= (FROM run)
),
own_orders AS (SELECT * FROM placed WHERE dt <= (FROM run))
SELECT u.id AS user_id, user_level,
  (
    SELECT source FROM own_starts s WHERE account = u.id AND source IS NOT NULL
    ORDER BY s.dt, log_id LIMIT 1
  ) AS source,
  (SELECT count(DISTINCT s.dt) FROM own_starts s WHERE account = u.id) AS active_days,
  (SELECT max(s.dt) FROM own_starts s WHERE account = u.id) AS last_active,
  (SELECT count(DISTINCT nullif(mid_id, '')) FROM own_starts WHERE account = u.id) AS device_count,
  (SELECT count(*) FROM own_orders o WHERE o.user_id = u.id) AS order_count,
  coalesce((SELECT sum(total_amount) FROM own_orders o WHERE o.user_id = u.id), 0) AS order_amount,
  (SELECT max(o.dt) FROM own_orders o WHERE o.user_id = u.id) AS last_order,
  coalesce(
    (SELECT sum(total_amount) FROM payments p WHERE p.user_id = u.id AND p.dt <= u.dt), 0
  ) AS payment_amount,
  (
    SELECT category1_id FROM categorised_lines l
    WHERE l.user_id = u.id AND l.dt <= u.dt AND category1_id IS NOT NULL
    GROUP BY category1_id ORDER BY count(*) DESC, category1_id LIMIT 1
  ) AS top_category1_id
FROM user_info u
WHERE u.dt = (FROM run)
