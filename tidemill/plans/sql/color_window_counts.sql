SELECT window_start, window_end, color, count(*) AS line_count
FROM clocked_events
WHERE NOT is_late AND end_ms <= final_ms - 2000
GROUP BY window_start, window_end, color
