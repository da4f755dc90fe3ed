SELECT
    hometown,
    count(*) AS match_count,
    count(DISTINCT band_id) AS band_count,
    count(DISTINCT player_id) AS player_count
FROM parsed_bands
JOIN parsed_players USING (band_id)
GROUP BY hometown
