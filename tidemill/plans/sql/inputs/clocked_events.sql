-- The valid timed lines, each with its 2-second window and the clocks of its delivery.
SELECT
    *,
    created_ms // 2000 * 2000 + 2000 AS end_ms,
    make_timestamptz((end_ms - 2000) * 1000) AS window_start,
    make_timestamptz(end_ms * 1000) AS window_end,
    coalesce(end_ms <= before_ms - 2000, false) AS is_late
FROM parsed_timed_lines
JOIN delivery_clocks USING (batch_no)
WHERE status = 'ok'
