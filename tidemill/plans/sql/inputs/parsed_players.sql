-- The player lines that are JSON objects.
SELECT
    line_id,
    batch_no,
    received_at,
    doc,
    if(json_type(doc, '$.id') LIKE '%BIGINT', try_cast(doc ->> '$.id' AS BIGINT), NULL) AS player_id,
    doc ->> '$.name' AS player_name,
    if(json_type(doc, '$.guitars') = 'ARRAY'
           AND list_has_all(['BIGINT', 'UBIGINT', 'NULL'], json_type(doc, '$.guitars[*]')),
       try_cast(doc -> '$.guitars' AS BIGINT[]), NULL) AS guitars,
    if(json_type(doc, '$.band') LIKE '%BIGINT', try_cast(doc ->> '$.band' AS BIGINT), NULL) AS band_id
FROM (SELECT *, if(try(json_type(line)) = 'OBJECT', line, NULL) AS doc FROM player_lines)
WHERE doc IS NOT NULL
