SELECT p.line_id, p.batch_no, player_id, p.band_id, band_name, hometown
FROM parsed_players p
JOIN parsed_bands b ON b.band_id = p.band_id AND b.batch_no <= p.batch_no
QUALIFY row_number() OVER (PARTITION BY p.line_id ORDER BY b.line_id DESC) = 1
