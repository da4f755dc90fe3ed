SELECT p.line_id AS player_line_id, player_id, p.band_id, b.line_id AS band_line_id, band_name, hometown
FROM parsed_players p
LEFT JOIN parsed_bands b ON b.band_id = p.band_id AND b.received_at <= p.received_at
QUALIFY row_number() OVER (PARTITION BY p.line_id ORDER BY b.received_at DESC, b.line_id DESC) = 1
