SELECT
    batch_no,
    window_start,
    window_end,
    color,
    (sum(count(*)) OVER (PARTITION BY window_start, color ORDER BY batch_no))::BIGINT AS line_count
FROM clocked_events
WHERE NOT is_late
GROUP BY batch_no, window_start, window_end, color
