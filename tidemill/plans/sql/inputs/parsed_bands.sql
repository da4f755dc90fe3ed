-- The band lines that are JSON objects.
SELECT
    line_id,
    batch_no,
    received_at,
    doc,
    if(json_type(doc, '$.id') LIKE '%BIGINT', try_cast(doc ->> '$.id' AS BIGINT), NULL) AS band_id,
    doc ->> '$.name' AS band_name,
    doc ->> '$.hometown' AS hometown,
    if(json_type(doc, '$.year') LIKE '%BIGINT', try_cast(doc ->> '$.year' AS BIGINT), NULL)
        AS formed_year
FROM (SELECT *, if(try(json_type(line)) = 'OBJECT', line, NULL) AS doc FROM band_lines)
WHERE doc IS NOT NULL
