SELECT
    line_id,
    batch_no,
    created,
    color,
    make_timestamptz((before_ms - 2000) * 1000) AS watermark,
    before_ms - 2000 - created_ms AS late_ms
FROM clocked_events
WHERE is_late
