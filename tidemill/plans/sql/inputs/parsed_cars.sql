-- One car per line that is not blank.
SELECT
    line_id,
    batch_no,
    doc,
    doc ->> '$.Name' AS car_name,
    if(json_type(doc, '$.Miles_per_Gallon') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
       try_cast(doc ->> '$.Miles_per_Gallon' AS DOUBLE), NULL) AS miles_per_gallon,
    if(json_type(doc, '$.Cylinders') LIKE '%BIGINT', try_cast(doc ->> '$.Cylinders' AS BIGINT), NULL)
        AS cylinders,
    if(json_type(doc, '$.Displacement') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
       try_cast(doc ->> '$.Displacement' AS DOUBLE), NULL) AS displacement,
    if(json_type(doc, '$.Horsepower') LIKE '%BIGINT', try_cast(doc ->> '$.Horsepower' AS BIGINT), NULL)
        AS horsepower,
    if(json_type(doc, '$.Weight_in_lbs') LIKE '%BIGINT', try_cast(doc ->> '$.Weight_in_lbs' AS BIGINT), NULL)
        AS weight_in_lbs,
    if(json_type(doc, '$.Acceleration') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
       try_cast(doc ->> '$.Acceleration' AS DOUBLE), NULL) AS acceleration,
    doc ->> '$.Year' AS model_year,
    doc ->> '$.Origin' AS origin
FROM (SELECT *, if(try(json_type(line)) = 'OBJECT', line, NULL) AS doc FROM car_lines)
WHERE line NOT SIMILAR TO '\s*'
