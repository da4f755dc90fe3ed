WITH counts AS (
    SELECT created_ms // 60000 * 60000 AS minute_ms, color, count(*) AS lines
    FROM clocked_events
    WHERE NOT is_late AND minute_ms + 60000 <= final_ms - 2000
    GROUP BY minute_ms, window_start, color
)
SELECT
    make_timestamptz(minute_ms * 1000) AS minute_start,
    color,
    sum(lines)::BIGINT AS line_count,
    count(*) AS active_windows,
    max(lines) AS peak_count
FROM counts
GROUP BY minute_ms, color
