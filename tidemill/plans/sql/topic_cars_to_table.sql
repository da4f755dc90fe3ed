SELECT DISTINCT
    partition_no,
    record_offset,
    record_time,
    doc ->> '$.Name' AS car_name,
    if(json_type(doc, '$.Cylinders') LIKE '%BIGINT', try_cast(doc ->> '$.Cylinders' AS BIGINT), NULL)
        AS cylinders,
    if(json_type(doc, '$.Horsepower') LIKE '%BIGINT', try_cast(doc ->> '$.Horsepower' AS BIGINT), NULL)
        AS horsepower
FROM (
    SELECT *, if(try(json_type(message_value)) = 'OBJECT', message_value, NULL) AS doc
    FROM decoded_records
)
WHERE topic = 'carsHistory' AND doc IS NOT NULL
