SELECT dt, count(*) FILTER (latest <= dt - 7) AS wastage_count
FROM (SELECT dt, mid_id, max(day) AS latest FROM device_history GROUP BY ALL)
GROUP BY dt
