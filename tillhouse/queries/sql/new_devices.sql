SELECT mid_id, min(day) AS create_date FROM device_days GROUP BY ALL
