SELECT version_name,
  count(log_id) AS start_count,
  count(*) FILTER (action = '2') AS failed_count,
  count(DISTINCT nullif(mid_id, '')) AS device_count,
  avg(loading) FILTER (loading >= 0) AS mean_loading_time,
  count(event_name) AS error_count,
  failed_count / nullif(start_count, 0) AS failure_rate,
  error_count / nullif(start_count, 0) AS errors_per_start
FROM (
  SELECT version_name, log_id, action, mid_id,
    try_cast(regexp_extract(loading_time, '^-?[0-9]{1,18}$') AS BIGINT) AS loading
  FROM starts
  UNION ALL BY NAME
  SELECT version_name, event_name FROM events WHERE event_name = 'error'
)
WHERE version_name <> ''
GROUP BY version_name
