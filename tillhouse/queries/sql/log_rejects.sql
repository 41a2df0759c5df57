SELECT log_id, dt,
  CASE
    WHEN line IS NULL THEN 'null_line'
    WHEN is_start AND is_upload THEN 'start_in_event'
    WHEN is_start THEN 'start_shape'
    WHEN NOT has_one_pipe THEN 'pipe_count'
    WHEN NOT has_time THEN 'server_time'
    ELSE 'body_shape'
  END AS reason,
  line
FROM collected
WHERE NOT is_valid
