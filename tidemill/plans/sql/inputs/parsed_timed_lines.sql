-- Every timed line with its status; only valid ones have a time and a color.
SELECT
    line_id,
    batch_no,
    received_at,
    status,
    if(status = 'ok', try_cast(split_part(line, ',', 1) AS BIGINT), NULL) AS created_ms,
    make_timestamptz(created_ms * 1000) AS created,
    if(status = 'ok', split_part(line, ',', 2), NULL) AS color
FROM (
    SELECT
        *,
        CASE
            WHEN split_part(line, ',', 1) NOT SIMILAR TO '[0-9]{1,14}' THEN 'bad_time'
            WHEN split_part(line, ',', 2) = '' THEN 'no_color'
            ELSE 'ok'
        END AS status
    FROM timed_lines
)
