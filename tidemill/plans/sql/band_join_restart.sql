SELECT
    b.line_id AS band_line_id,
    p.line_id AS player_line_id,
    band_id,
    player_id,
    greatest(b.batch_no, p.batch_no) AS matched_batch_no
FROM parsed_bands b
JOIN parsed_players p USING (band_id)
