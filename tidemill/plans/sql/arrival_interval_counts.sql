SELECT
    make_timestamptz(epoch_us(received_at) // 2000000 * 2000000) AS interval_start,
    count(*) AS line_count,
    count(created) AS valid_lines,
    max(epoch_us(received_at) // 1000 - created_ms) AS max_delay_ms
FROM parsed_timed_lines
GROUP BY interval_start
