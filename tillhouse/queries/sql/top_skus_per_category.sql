SELECT monday, category1_id,
  row_number() OVER (PARTITION BY monday, category1_id ORDER BY amount DESC, sku_id)::INTEGER AS rank,
  sku_id, units, amount
FROM (
  SELECT date_trunc('week', dt)::DATE AS monday, category1_id, sku_id,
    coalesce(sum(sku_num), 0)::BIGINT AS units, coalesce(sum(amount), 0) AS amount
  FROM categorised_lines
  WHERE category1_id IS NOT NULL
  GROUP BY ALL
)
QUALIFY rank <= 10
