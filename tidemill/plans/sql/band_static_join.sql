SELECT band_id, band_name, hometown, formed_year, player_id, player_name, guitars
FROM bands
JOIN guitar_players USING (band_id)
