SELECT dt, version_name, event_name, count(*) AS event_count, count(DISTINCT log_id) AS upload_count
FROM events
GROUP BY ALL
