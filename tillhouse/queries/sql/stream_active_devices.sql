SELECT dt, area, count(DISTINCT [mid_id]) AS device_count, count(*) AS start_count
FROM starts
GROUP BY ALL
