WITH members AS (SELECT *, count(*) OVER (PARTITION BY sku_id) AS baskets FROM baskets)
SELECT a.sku_id AS sku_a, b.sku_id AS sku_b, count(*) AS pair_count,
  a.baskets AS count_a, b.baskets AS count_b,
  pair_count / count_a AS confidence_ab, pair_count / count_b AS confidence_ba,
  pair_count * (SELECT count(DISTINCT order_id) FROM baskets) / (count_a * count_b) AS lift
FROM members a JOIN members b ON a.order_id = b.order_id AND a.sku_id < b.sku_id
GROUP BY sku_a, sku_b, count_a, count_b
HAVING pair_count >= 3
