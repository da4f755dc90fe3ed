WITH counts AS (
    SELECT window_start, end_ms, color, count(*) AS line_count
    FROM clocked_events
    WHERE NOT is_late
    GROUP BY window_start, end_ms, color
)
SELECT window_start, color, line_count, min(batch_no) AS closing_batch_no
FROM counts
JOIN delivery_clocks ON end_ms <= after_ms - 2000
GROUP BY window_start, color, line_count
