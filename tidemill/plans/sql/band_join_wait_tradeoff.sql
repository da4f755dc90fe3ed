WITH waits AS (
    SELECT p.line_id, min(abs(epoch_us(p.received_at) - epoch_us(b.received_at))) / 60e6 AS minutes
    FROM parsed_players p
    LEFT JOIN parsed_bands b USING (band_id)
    WHERE band_id IS NOT NULL
    GROUP BY p.line_id
)
SELECT
    bound_minutes,
    (SELECT count(*) FROM waits WHERE minutes <= bound_minutes) AS matched_lines,
    (SELECT count(*) FROM waits WHERE minutes > bound_minutes) AS missed_lines,
    (SELECT count(*) FROM waits WHERE minutes IS NULL) AS bandless_lines
FROM (SELECT unnest([1, 10, 60, 360, 1440]) AS bound_minutes)
