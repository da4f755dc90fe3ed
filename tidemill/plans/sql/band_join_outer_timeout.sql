SELECT
    b.line_id AS band_line_id,
    p.line_id AS player_line_id,
    coalesce(b.band_id, p.band_id) AS band_id,
    CASE
        WHEN p.line_id IS NULL THEN 'band_only'
        WHEN b.line_id IS NULL THEN 'player_only'
        ELSE 'matched'
    END AS status
FROM parsed_bands b
FULL JOIN parsed_players p
    ON b.band_id = p.band_id
    AND p.received_at BETWEEN b.received_at - INTERVAL 1 HOUR AND b.received_at + INTERVAL 1 HOUR
WHERE coalesce(b.band_id, p.band_id) IS NOT NULL
