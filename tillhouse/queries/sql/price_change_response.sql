WITH changes AS (
  SELECT id, dt, lag(price) OVER (PARTITION BY id ORDER BY dt) AS old_price, price AS new_price
  FROM sku_info
  WHERE price IS NOT NULL
  QUALIFY old_price <> new_price
),
observed AS (
  SELECT unnest(generate_series(min(dt), max(dt), INTERVAL 1 DAY))::DATE AS day FROM sold_lines
),
weeks AS (
  SELECT c.id AS sku_id, c.dt, old_price, new_price,
    coalesce(sum(sku_num) FILTER (l.dt BETWEEN c.dt - 7 AND c.dt - 1), 0)::BIGINT AS units_before,
    coalesce(sum(sku_num) FILTER (l.dt BETWEEN c.dt AND c.dt + 6), 0)::BIGINT AS units_after
  FROM changes c LEFT JOIN sold_lines l ON l.sku_id = c.id
  GROUP BY ALL
)
SELECT *,
  units_before / nullif(days_before, 0) AS daily_units_before,
  units_after / nullif(days_after, 0) AS daily_units_after
FROM (
  SELECT *,
    (SELECT count(*) FROM observed WHERE day BETWEEN dt - 7 AND dt - 1)::INTEGER AS days_before,
    (SELECT count(*) FROM observed WHERE day BETWEEN dt AND dt + 6)::INTEGER AS days_after
  FROM weeks
)
