-- Each text line as a 32-bit integer, or null.
SELECT try_cast(regexp_extract(line, '^[\s\v]*([+-]?[0-9]+)[\s\v]*$', 1) AS INTEGER) AS number
FROM text_lines
