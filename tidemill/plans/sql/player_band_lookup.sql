SELECT
    line_id,
    player_id,
    p.band_id,
    band_name,
    hometown,
    CASE
        WHEN p.band_id IS NULL THEN 'no_band'
        WHEN b.band_id IS NULL THEN 'unknown_band'
        ELSE 'matched'
    END AS status
FROM parsed_players p
LEFT JOIN bands b ON b.band_id = p.band_id
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY band_name NULLS LAST, hometown NULLS LAST) = 1
