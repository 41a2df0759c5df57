SELECT * EXCLUDE (line, readable) FROM starts
