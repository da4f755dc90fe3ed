SELECT line AS names, count(*) AS name_count
FROM text_lines
GROUP BY line
