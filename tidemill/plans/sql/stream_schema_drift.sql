WITH lines AS (
    SELECT
        'band_lines' AS source_table, batch_no, line_id, doc,
        ['id', 'name', 'hometown', 'year'] AS expected,
        [if(band_id IS NULL, 'id', ''), if(formed_year IS NULL, 'year', '')] AS read_as_null
    FROM parsed_bands
    UNION ALL
    SELECT
        'player_lines', batch_no, line_id, doc,
        ['id', 'name', 'guitars', 'band'],
        [if(player_id IS NULL, 'id', ''), if(guitars IS NULL, 'guitars', ''), if(band_id IS NULL, 'band', '')]
    FROM parsed_players
), fields AS (
    SELECT *, unnest(json_keys(doc)) AS field_name, unnest(json_type(doc, '$.*')) AS kind
    FROM lines
)
SELECT
    source_table,
    batch_no,
    field_name,
    CASE
        WHEN NOT list_contains(expected, field_name) THEN 'unknown'
        WHEN list_contains(read_as_null, field_name) AND kind <> 'NULL' THEN 'mistyped'
    END AS issue,
    count(*) AS line_count,
    min(line_id) AS first_line_id
FROM fields
WHERE issue IS NOT NULL
GROUP BY source_table, batch_no, field_name, issue
