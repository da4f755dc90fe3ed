SELECT line_id, created, color, status
FROM parsed_timed_lines
