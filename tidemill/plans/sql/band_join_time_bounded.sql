SELECT
    b.line_id AS band_line_id,
    p.line_id AS player_line_id,
    band_id,
    band_name,
    player_id,
    player_name,
    floor((epoch_us(p.received_at) - epoch_us(b.received_at)) / 1000)::BIGINT AS gap_ms
FROM parsed_bands b
JOIN parsed_players p USING (band_id)
WHERE p.received_at BETWEEN b.received_at - INTERVAL 1 HOUR AND b.received_at + INTERVAL 1 HOUR
