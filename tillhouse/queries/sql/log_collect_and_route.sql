SELECT log_id, if(is_start, 'topic_start', 'topic_event') AS topic, dt, line
FROM collected
WHERE is_valid
