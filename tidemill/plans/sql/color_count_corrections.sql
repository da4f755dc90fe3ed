SELECT window_start, color, count(*) FILTER (NOT is_late) AS streamed_count, count(*) AS corrected_count
FROM clocked_events
GROUP BY window_start, color
HAVING bool_or(is_late)
