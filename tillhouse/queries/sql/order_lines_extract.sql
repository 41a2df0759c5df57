SELECT * FROM dated_lines
