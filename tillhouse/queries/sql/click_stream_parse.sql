SELECT * EXCLUDE (batch_end) FROM clicks
