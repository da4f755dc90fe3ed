WITH fates AS (
    SELECT
        delay_seconds,
        CASE
            WHEN end_ms <= before_ms - delay_seconds * 1000 THEN 'dropped'
            WHEN end_ms <= final_ms - delay_seconds * 1000 THEN 'emitted'
            ELSE 'pending'
        END AS fate
    FROM (SELECT *, unnest([0, 2, 10, 60, 300]) AS delay_seconds FROM clocked_events)
)
SELECT
    delay_seconds,
    count(*) FILTER (fate = 'dropped') AS dropped_lines,
    count(*) FILTER (fate = 'emitted') AS emitted_lines,
    count(*) FILTER (fate = 'pending') AS pending_lines
FROM (SELECT unnest([0, 2, 10, 60, 300]) AS delay_seconds)
LEFT JOIN fates USING (delay_seconds)
GROUP BY delay_seconds
