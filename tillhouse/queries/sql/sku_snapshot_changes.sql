WITH steps AS (
  SELECT dt AS earlier_dt, lead(dt) OVER (ORDER BY dt) AS later_dt
  FROM (SELECT DISTINCT dt FROM sku_info)
),
compared AS (
  SELECT id, later_dt AS dt,
    CASE WHEN a.dt IS NULL THEN 'insert' WHEN b.dt IS NULL THEN 'delete' ELSE 'update' END
      AS change_type,
    if(change_type = 'update', concat_ws(',',
      if(a.spu_id IS DISTINCT FROM b.spu_id, 'spu_id', NULL),
      if(a.price IS DISTINCT FROM b.price, 'price', NULL),
      if(a.sku_name IS DISTINCT FROM b.sku_name, 'sku_name', NULL),
      if(a.sku_desc IS DISTINCT FROM b.sku_desc, 'sku_desc', NULL),
      if(a.weight IS DISTINCT FROM b.weight, 'weight', NULL),
      if(a.tm_id IS DISTINCT FROM b.tm_id, 'tm_id', NULL),
      if(a.category3_id IS DISTINCT FROM b.category3_id, 'category3_id', NULL),
      if(a.create_time IS DISTINCT FROM b.create_time, 'create_time', NULL)
    ), NULL) AS changed_columns,
    a.price AS old_price, b.price AS new_price
  FROM (SELECT * FROM sku_info JOIN steps ON dt = earlier_dt WHERE later_dt IS NOT NULL) a
  FULL JOIN (SELECT * FROM sku_info JOIN steps ON dt = later_dt) b USING (id, later_dt)
)
SELECT * FROM compared WHERE changed_columns IS DISTINCT FROM ''
