WITH docs AS (
    SELECT source_table, if(try(json_type(line)) = 'OBJECT', line, '{}') AS doc
    FROM (
        SELECT 'band_lines' AS source_table, line FROM band_lines
        UNION ALL
        SELECT 'player_lines', line FROM player_lines
        UNION ALL
        SELECT 'guitar_lines', line FROM guitar_lines
    )
), fields AS (
    SELECT source_table, unnest(json_keys(doc)) AS field_name, unnest(json_type(doc, '$.*')) AS found
    FROM docs
)
SELECT
    source_table,
    field_name,
    CASE
        WHEN bool_and(kind LIKE '%BIGINT') THEN 'bigint'
        WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
        WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
        WHEN bool_and(kind = 'ARRAY') THEN 'array'
        WHEN bool_and(kind = 'OBJECT') THEN 'struct'
        ELSE 'string'
    END AS field_kind,
    count(kind) AS filled_lines
FROM (SELECT *, nullif(found, 'NULL') AS kind FROM fields)
GROUP BY source_table, field_name
