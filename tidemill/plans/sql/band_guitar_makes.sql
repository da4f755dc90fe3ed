WITH catalogue AS (
    SELECT (doc ->> '$.id')::BIGINT AS guitar_id, doc ->> '$.make' AS make
    FROM (SELECT *, if(try(json_type(line)) = 'OBJECT', line, NULL) AS doc FROM guitar_lines)
    WHERE json_type(doc, '$.id') LIKE '%BIGINT'
    QUALIFY row_number() OVER (PARTITION BY guitar_id ORDER BY line_id DESC) = 1
)
SELECT
    band_id,
    make,
    count(DISTINCT player_id) AS player_count,
    count(DISTINCT guitar_id) AS guitar_count
FROM (SELECT band_id, player_id, unnest(guitars) AS guitar_id FROM guitar_players)
JOIN catalogue USING (guitar_id)
WHERE player_id IS NOT NULL AND band_id IN (SELECT band_id FROM bands)
GROUP BY band_id, make
