SELECT dt, line, min(log_id) AS log_id
FROM event_log later
WHERE line IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM event_log earlier
  WHERE earlier.line = later.line AND earlier.dt BETWEEN later.dt - 2 AND later.dt - 1
)
GROUP BY ALL
