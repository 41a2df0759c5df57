SELECT dt, count(*) FILTER (days = 1 AND latest <= dt - 7) AS silent_count
FROM (SELECT dt, mid_id, count(*) AS days, max(day) AS latest FROM device_history GROUP BY ALL)
GROUP BY dt
