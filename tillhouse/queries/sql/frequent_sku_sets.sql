WITH RECURSIVE subsets(order_id, members) AS (
  SELECT order_id, [sku_id] FROM baskets
  UNION ALL
  SELECT order_id, list_append(members, sku_id)
  FROM subsets JOIN baskets USING (order_id)
  WHERE sku_id > members[-1] AND len(members) < 4
)
SELECT array_to_string(members, ',') AS sku_ids, len(members)::INTEGER AS set_size,
  count(*) AS basket_count
FROM subsets
WHERE len(members) >= 2
GROUP BY members
HAVING basket_count >= 5
