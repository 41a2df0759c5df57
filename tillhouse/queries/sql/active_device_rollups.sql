WITH periods AS (
  SELECT 'day' AS grain, dt AS first_day, dt AS last_day, dt::VARCHAR AS period, * FROM starts
  UNION ALL
  SELECT 'week', date_trunc('week', dt)::DATE AS monday, monday + 6, monday || '_' || (monday + 6), *
  FROM starts
  UNION ALL
  SELECT 'month', date_trunc('month', dt)::DATE, last_day(dt), strftime(dt, '%Y-%m'), * FROM starts
)
SELECT grain, period, first_day, last_day, mid_id,
  coalesce(string_agg(DISTINCT user_id, '|' ORDER BY user_id), '') AS user_id,
  coalesce(string_agg(DISTINCT version_code, '|' ORDER BY version_code), '') AS version_code,
  coalesce(string_agg(DISTINCT version_name, '|' ORDER BY version_name), '') AS version_name,
  coalesce(string_agg(DISTINCT lang, '|' ORDER BY lang), '') AS lang,
  coalesce(string_agg(DISTINCT source, '|' ORDER BY source), '') AS source,
  coalesce(string_agg(DISTINCT os, '|' ORDER BY os), '') AS os,
  coalesce(string_agg(DISTINCT area, '|' ORDER BY area), '') AS area,
  coalesce(string_agg(DISTINCT model, '|' ORDER BY model), '') AS model,
  coalesce(string_agg(DISTINCT brand, '|' ORDER BY brand), '') AS brand,
  coalesce(string_agg(DISTINCT sdk_version, '|' ORDER BY sdk_version), '') AS sdk_version,
  coalesce(string_agg(DISTINCT gmail, '|' ORDER BY gmail), '') AS gmail,
  coalesce(string_agg(DISTINCT height_width, '|' ORDER BY height_width), '') AS height_width,
  coalesce(string_agg(DISTINCT app_time, '|' ORDER BY app_time), '') AS app_time,
  coalesce(string_agg(DISTINCT network, '|' ORDER BY network), '') AS network,
  coalesce(string_agg(DISTINCT lng, '|' ORDER BY lng), '') AS lng,
  coalesce(string_agg(DISTINCT lat, '|' ORDER BY lat), '') AS lat
FROM periods
GROUP BY grain, period, first_day, last_day, mid_id
