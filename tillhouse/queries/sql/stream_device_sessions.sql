WITH timed AS (
  SELECT log_id, mid_id, try_cast(regexp_extract(server_time, '^-?[0-9]{1,18}$') AS BIGINT) AS ms
  FROM uploads
  WHERE mid_id <> '' AND ms IS NOT NULL
),
numbered AS (
  SELECT *, count(*) FILTER (gap >= 1800000) OVER (PARTITION BY mid_id ORDER BY ms) AS session
  FROM (SELECT *, ms - lag(ms) OVER (PARTITION BY mid_id ORDER BY ms) AS gap FROM timed)
)
SELECT mid_id, min(ms) AS first_ms, max(ms) AS last_ms,
  count(DISTINCT log_id) AS upload_count, count(position) AS event_count
FROM numbered LEFT JOIN events USING (log_id, mid_id)
GROUP BY mid_id, session
