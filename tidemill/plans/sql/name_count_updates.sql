SELECT
    batch_no,
    line AS names,
    (sum(count(*)) OVER (PARTITION BY line ORDER BY batch_no))::BIGINT AS name_count
FROM text_lines
GROUP BY batch_no, line
