WITH sides AS (
    SELECT *, list_sort(list_distinct(list_filter(
        json_keys(doc), lambda name: json_type(doc, '/' || name) <> 'NULL'))) AS fields
    FROM (
        SELECT 'band' AS side, line_id, doc, doc ->> '$.id' AS band_key FROM parsed_bands
        UNION ALL SELECT 'player', line_id, doc, doc ->> '$.band' FROM parsed_players
    )
)
SELECT
    b.line_id AS band_line_id,
    p.line_id AS player_line_id,
    band_key,
    b.doc ->> '$.name' AS band_name,
    p.doc ->> '$.name' AS player_name,
    b.fields AS band_fields,
    p.fields AS player_fields
FROM sides b JOIN sides p USING (band_key)
WHERE b.side = 'band' AND p.side = 'player'
