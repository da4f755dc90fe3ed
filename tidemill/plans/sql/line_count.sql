SELECT count(*) AS number_of_lines
FROM text_lines
