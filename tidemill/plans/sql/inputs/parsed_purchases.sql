-- Every purchase line, with null for what is unreadable.
SELECT
    line_id,
    doc ->> '$.id' AS purchase_id,
    CASE
        WHEN (doc ->> '$.time') SIMILAR TO '\d{4}-\d\d-\d\dT[\d:.]+(Z|[+-][\d:]+)'
            THEN try_cast(doc ->> '$.time' AS TIMESTAMPTZ)
        WHEN (doc ->> '$.time') SIMILAR TO '\d{4}-\d\d-\d\dT[\d:.]+'
            THEN try_cast((doc ->> '$.time') || 'Z' AS TIMESTAMPTZ)
    END AS purchased_at,
    doc ->> '$.item' AS item,
    if(json_type(doc, '$.quantity') LIKE '%BIGINT', try_cast(doc ->> '$.quantity' AS INTEGER), NULL)
        AS quantity
FROM (SELECT *, if(try(json_type(line)) = 'OBJECT', line, NULL) AS doc FROM purchase_lines)
