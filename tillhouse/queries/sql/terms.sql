-- Definitions that the statements in this folder share. They are written for DuckDB, over the input
-- tables, in the most literal way rather than the fastest.
WITH collected AS (
  SELECT log_id, dt, line,
    contains(line, 'start') AS is_start,
    regexp_full_match(line, '(?s)[\x00-\x20]*\{.*\}[\x00-\x20]*') AS is_braced,
    string_split(rtrim(line, '|'), '|') AS parts,
    len(parts) = 2 AS has_one_pipe,
    regexp_full_match(parts[1], '\p{Nd}{13}') AS has_time,
    has_one_pipe AND has_time
      AND regexp_full_match(parts[2], '(?s)[\x00-\x20]*\{.*\}[\x00-\x20]*') AS is_upload,
    coalesce(if(is_start, is_braced, is_upload), false) AS is_valid
  FROM collector_log
),
starts AS (
  SELECT log_id, dt,
    doc ->> 'mid' AS mid_id,
    doc ->> 'uid' AS user_id,
    doc ->> 'vc' AS version_code,
    doc ->> 'vn' AS version_name,
    doc ->> 'l' AS lang,
    doc ->> 'sr' AS source,
    doc ->> 'os' AS os,
    doc ->> 'ar' AS area,
    doc ->> 'md' AS model,
    doc ->> 'ba' AS brand,
    doc ->> 'sv' AS sdk_version,
    doc ->> 'g' AS gmail,
    doc ->> 'hw' AS height_width,
    doc ->> 't' AS app_time,
    doc ->> 'nw' AS network,
    doc ->> 'ln' AS lng,
    doc ->> 'la' AS lat,
    doc ->> 'entry' AS entry,
    doc ->> 'open_ad_type' AS open_ad_type,
    doc ->> 'action' AS action,
    doc ->> 'loading_time' AS loading_time,
    doc ->> 'detail' AS detail,
    doc ->> 'extend1' AS extend1,
    line, doc IS NOT NULL AS readable
  FROM (SELECT *, if(json_type(try_cast(line AS JSON)) = 'OBJECT', line, NULL) AS doc FROM start_log)
),
device_days AS (SELECT DISTINCT mid_id, dt AS day FROM starts),
device_history AS (
  SELECT dt, mid_id, day, date_trunc('week', dt)::DATE AS monday
  FROM (SELECT DISTINCT dt FROM start_log) JOIN device_days ON day <= dt
),
uploads AS (
  SELECT log_id, dt,
    coalesce(doc ->> '$.cm.mid', '') AS mid_id,
    coalesce(doc ->> '$.cm.uid', '') AS user_id,
    coalesce(doc ->> '$.cm.vc', '') AS version_code,
    coalesce(doc ->> '$.cm.vn', '') AS version_name,
    coalesce(doc ->> '$.cm.l', '') AS lang,
    coalesce(doc ->> '$.cm.sr', '') AS source,
    coalesce(doc ->> '$.cm.os', '') AS os,
    coalesce(doc ->> '$.cm.ar', '') AS area,
    coalesce(doc ->> '$.cm.md', '') AS model,
    coalesce(doc ->> '$.cm.ba', '') AS brand,
    coalesce(doc ->> '$.cm.sv', '') AS sdk_version,
    coalesce(doc ->> '$.cm.g', '') AS gmail,
    coalesce(doc ->> '$.cm.hw', '') AS height_width,
    coalesce(doc ->> '$.cm.t', '') AS app_time,
    coalesce(doc ->> '$.cm.nw', '') AS network,
    coalesce(doc ->> '$.cm.ln', '') AS lng,
    coalesce(doc ->> '$.cm.la', '') AS lat,
    if(len(parts) = 2, parts[1], '') AS server_time,
    line, doc
  FROM (
    SELECT *,
      string_split(rtrim(line, '|'), '|') AS parts,
      if(len(parts) = 2 AND json_type(try_cast(parts[2] AS JSON)) = 'OBJECT', parts[2], NULL) AS doc
    FROM event_log
  )
),
events AS (
  SELECT log_id, position, * EXCLUDE (log_id, position),
    event_json ->> 'en' AS event_name, event_json -> 'kv' AS kv
  FROM (
    SELECT * EXCLUDE (line, doc, elements),
      unnest(elements) AS event_json, unnest(range(len(elements)))::INTEGER AS position
    FROM (SELECT *, json_extract(doc, '$.et[*]') AS elements FROM uploads)
  )
  WHERE json_type(event_json) = 'OBJECT' AND (event_json ->> 'en') IS NOT NULL
),
product_events AS (
  SELECT log_id, position, dt, mid_id, user_id, event_name,
    kv ->> 'action' AS action,
    kv ->> 'place' AS place,
    try_cast(regexp_extract(event_json ->> 'ett', '^-?[0-9]{1,18}$') AS BIGINT) AS ett,
    try_cast(regexp_extract(
      kv ->> if(event_name = 'favorites', 'course_id', 'goodsid'), '^-?[0-9]{1,18}$'
    ) AS BIGINT) AS sku_id
  FROM events
),
clicks AS (
  SELECT msg_id, received_at,
    try_strptime(pieces[1], '%Y%m%d%H%M') AS click_minute, click_minute::DATE AS click_date,
    pieces[2] AS province, pieces[3] AS city, pieces[4] AS user_id, pieces[5] AS ad_id,
    time_bucket(INTERVAL 5 SECOND, received_at) + INTERVAL 5 SECOND AS batch_end
  FROM (SELECT *, string_split(line, ' ') AS pieces FROM ad_click_log)
  WHERE regexp_matches(line, '^[0-9]{12}( [^ ]+){4}') AND line NOT LIKE '0000%'
    AND strftime(click_minute, '%Y%m%d%H%M') = pieces[1]
),
counted_clicks AS (
  SELECT *, count(*) OVER (PARTITION BY user_id, ad_id, click_date ORDER BY batch_end) AS so_far
  FROM clicks
),
bans AS (
  SELECT user_id, min(batch_end) AS banned_at FROM counted_clicks WHERE so_far >= 5 GROUP BY ALL
),
accepted_clicks AS (
  SELECT clicks.* FROM clicks LEFT JOIN bans USING (user_id)
  WHERE banned_at IS NULL OR received_at < banned_at
),
placed AS (SELECT *, create_time::DATE AS dt FROM order_info WHERE create_time IS NOT NULL),
payments AS (
  SELECT *, payment_time::DATE AS dt FROM payment_info
  WHERE id IS NOT NULL AND payment_time IS NOT NULL
),
order_feed AS (
  SELECT * FROM placed
  UNION
  SELECT *, operate_time::DATE FROM order_info WHERE operate_time IS NOT NULL
),
dated_lines AS (
  SELECT l.id, order_id, user_id, sku_id, sku_name, order_price, sku_num, create_time, dt
  FROM order_detail l JOIN placed ON placed.id = l.order_id
),
sold_lines AS (
  SELECT *, order_price::DECIMAL(38, 2) * sku_num AS amount FROM dated_lines WHERE id IS NOT NULL
),
baskets AS (SELECT DISTINCT order_id, sku_id FROM sold_lines WHERE sku_id IS NOT NULL),
listed AS (
  SELECT s.id, spu_id, price, sku_name, sku_desc, weight, tm_id,
    category3_id, category2_id, category1_id,
    c3.name AS category3_name, c2.name AS category2_name, c1.name AS category1_name,
    create_time, dt
  FROM sku_info s
  JOIN base_category3 c3 ON c3.id = category3_id
  JOIN base_category2 c2 ON c2.id = category2_id
  JOIN base_category1 c1 ON c1.id = category1_id
),
categorised_lines AS (
  SELECT l.*, tm_id, category1_id, category2_id, category3_id, category1_name
  FROM sold_lines l LEFT JOIN listed ON listed.id = l.sku_id AND listed.dt = l.dt
),
gmv AS (
  SELECT dt, count(order_id) AS gmv_count,
    coalesce(sum(ordered), 0) AS gmv_amount, coalesce(sum(paid), 0) AS payment_amount
  FROM (
    SELECT dt, id AS order_id, total_amount AS ordered FROM placed
    UNION ALL BY NAME
    SELECT dt, total_amount AS paid FROM payments
  )
  GROUP BY dt
)
